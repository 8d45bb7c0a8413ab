-- uses: bronze_normalize, typed_blocks, decoded_history, pool_cursors
SELECT chain_name, pool_address,
    CASE WHEN height IS NOT NULL THEN greatest(height - coalesce(fetched, -1), 0) END AS blocks_behind,
    (SELECT count(*) FROM bronze_normalize l
        WHERE l.chain_name = p.chain_name AND l.pool_address = p.pool_address
            AND l.block_height > coalesce(decoded, -1)) AS n_pending_logs,
    last_event_timestamp, chain_time - last_event_timestamp AS lag_seconds
FROM (SELECT DISTINCT chain_name, lower(pool_address) AS pool_address FROM tracked_pools) p
LEFT JOIN chain_heads USING (chain_name)
LEFT JOIN pool_cursors USING (chain_name, pool_address)
LEFT JOIN (SELECT chain_name, max(block_timestamp) AS chain_time FROM typed_blocks GROUP BY ALL) USING (chain_name)
LEFT JOIN (SELECT chain_name, pool_address, max(block_timestamp) AS last_event_timestamp FROM decoded_history GROUP BY ALL)
    USING (chain_name, pool_address)
