-- uses: attach_block_time
SELECT job_name, chain_name, pool_address, coalesce(reached, c.last_block) AS last_block, c.last_block AS previous_block,
    CASE WHEN c.last_block IS NULL THEN 'insert' WHEN reached IS NULL THEN 'keep' ELSE 'update' END AS change_type
FROM block_cursors c
FULL JOIN (
    SELECT 'decode' AS job_name, chain_name, pool_address, max(block_number) AS reached
    FROM attach_block_time
    GROUP BY ALL) USING (job_name, chain_name, pool_address)
