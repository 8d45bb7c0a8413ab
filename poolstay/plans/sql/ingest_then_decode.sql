-- uses: screened_logs, fetch_ranges
SELECT r.chain_name, r.pool_address, count(*) FILTER (block_height > old_cursor) AS n_landed,
    count(*) FILTER (
        block_height > decoded AND reason IS NULL AND event_name IN ('Mint', 'Burn', 'Swap', 'Initialize')) AS n_decoded,
    count(reason) FILTER (block_height > decoded) AS n_rejected,
    new_cursor AS fetch_cursor,
    greatest(decoded, max(block_height) FILTER (block_timestamp IS NOT NULL)) AS decode_cursor
FROM fetch_ranges r
LEFT JOIN screened_logs l ON l.chain_name = r.chain_name AND l.pool_address = r.pool_address AND block_height <= new_cursor
GROUP BY r.chain_name, r.pool_address, new_cursor, decoded
