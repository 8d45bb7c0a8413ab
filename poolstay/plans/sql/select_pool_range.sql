-- uses: tagged_logs, fetch_ranges
SELECT l.*
FROM tagged_logs l
JOIN fetch_ranges USING (chain_name, pool_address)
WHERE block_height > old_cursor AND block_height <= height
