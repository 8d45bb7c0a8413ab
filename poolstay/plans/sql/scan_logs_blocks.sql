-- uses: tagged_logs, typed_blocks
SELECT source, chain_name, count(*) AS n_rows, min(block_height) AS first_block, max(block_height) AS last_block
FROM (
    SELECT 'logs' AS source, chain_name, block_height FROM tagged_logs
    UNION ALL SELECT 'blocks', chain_name, block_height FROM typed_blocks)
GROUP BY ALL
