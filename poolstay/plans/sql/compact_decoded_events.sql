-- uses: decoded_history
SELECT source_table, chain_name, pool_address, count(*) AS n_before, count(*) FILTER (kept) AS n_after,
    count(*) FILTER (NOT kept) AS n_removed,
    min(block_height) FILTER (kept) AS first_block, max(block_height) FILTER (kept) AS last_block
FROM (
    SELECT *, 1 = row_number() OVER (
        PARTITION BY source_table, chain_name, transaction_hash, log_number,
            CASE WHEN transaction_hash IS NULL OR log_number IS NULL THEN whole_row END
        ORDER BY whole_row) AS kept
    FROM decoded_history)
GROUP BY ALL
