-- uses: screened_logs, pool_cursors
SELECT chain_name, pool_address, old_cursor,
    greatest(old_cursor, max(block_height) FILTER (block_timestamp IS NOT NULL)) AS new_cursor,
    count(*) FILTER (fate = 'Mint') AS n_mints, count(*) FILTER (fate = 'Burn') AS n_burns,
    count(*) FILTER (fate = 'Swap') AS n_swaps, count(*) FILTER (fate = 'Initialize') AS n_initializes,
    count(*) FILTER (fate = 'rejected') AS n_rejected,
    count(*) FILTER (fate NOT IN ('Mint', 'Burn', 'Swap', 'Initialize', 'rejected', 'old')) AS n_other
FROM (
    SELECT *, coalesce(decoded, -1) AS old_cursor,
        CASE WHEN block_height <= old_cursor THEN 'old' WHEN reason IS NOT NULL THEN 'rejected'
            ELSE coalesce(event_name, 'unknown') END AS fate
    FROM screened_logs
    LEFT JOIN pool_cursors USING (chain_name, pool_address))
GROUP BY chain_name, pool_address, old_cursor
