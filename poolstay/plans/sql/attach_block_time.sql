-- uses: screened_logs
SELECT chain_name, pool_address, block_height AS block_number, transaction_hash,
    CAST(transaction_index AS BIGINT) AS transaction_index, CAST(log_index AS BIGINT) AS log_index, block_timestamp
FROM screened_logs
WHERE block_timestamp IS NOT NULL
