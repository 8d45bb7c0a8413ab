SELECT chain_name, pool_address,
    max(last_block) FILTER (job_name = 'fetch') AS fetched, max(last_block) FILTER (job_name = 'decode') AS decoded
FROM block_cursors
GROUP BY ALL
