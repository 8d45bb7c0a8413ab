-- uses: screened_logs
SELECT chain_name, pool_address, block_height AS block_number, transaction_hash,
    CAST(log_index AS BIGINT) AS log_index, reason
FROM screened_logs
WHERE reason IS NOT NULL
