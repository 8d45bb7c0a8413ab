-- uses: stage_lp_events, stage_swaps
SELECT model, unnest([entry.key FOR entry IN map_entries(is_null) IF entry.value]) AS column_name,
    chain_name, pool_address, block_number, transaction_hash, transaction_index, log_index
FROM (
    SELECT *, 'stage_lp_events' AS model,
        MAP {
            'transaction_hash': transaction_hash IS NULL, 'log_index': log_index IS NULL,
            'block_timestamp': block_timestamp IS NULL, 'event_type': event_type IS NULL, 'owner': owner IS NULL,
            'position_key': position_key IS NULL, 'liquidity_delta': liquidity_delta IS NULL
        } AS is_null
    FROM stage_lp_events
    UNION ALL BY NAME
    SELECT *, 'stage_swaps' AS model,
        MAP {'transaction_hash': transaction_hash IS NULL, 'sqrt_price_x96': sqrt_price_x96 IS NULL} AS is_null
    FROM stage_swaps)
