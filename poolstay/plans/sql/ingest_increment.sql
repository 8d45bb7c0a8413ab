-- uses: select_pool_range, typed_blocks
SELECT chain_name, pool_address, old_cursor, new_cursor, count(transaction_hash) AS n_logs,
    count(DISTINCT listed) AS n_blocks, min(block_height) AS first_block, max(block_height) AS last_block
FROM fetch_ranges
LEFT JOIN (SELECT DISTINCT * FROM select_pool_range) USING (chain_name, pool_address)
LEFT JOIN (SELECT DISTINCT chain_name, block_height, block_height AS listed FROM typed_blocks)
    USING (chain_name, block_height)
GROUP BY ALL
