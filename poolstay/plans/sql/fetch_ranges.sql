-- uses: pool_cursors
SELECT chain_name, pool_address, height, coalesce(fetched, -1) AS old_cursor, greatest(old_cursor, height) AS new_cursor,
    coalesce(decoded, -1) AS decoded
FROM (SELECT DISTINCT chain_name, lower(pool_address) AS pool_address FROM tracked_pools)
JOIN chain_heads USING (chain_name)
LEFT JOIN pool_cursors USING (chain_name, pool_address)
