-- uses: decode_mints, decode_burns, decode_swaps, decode_initializes
SELECT 'Mint' AS event_name, * FROM decode_mints
UNION ALL BY NAME SELECT 'Burn' AS event_name, * FROM decode_burns
UNION ALL BY NAME SELECT 'Swap' AS event_name, * FROM decode_swaps
UNION ALL BY NAME SELECT 'Initialize' AS event_name, * FROM decode_initializes
