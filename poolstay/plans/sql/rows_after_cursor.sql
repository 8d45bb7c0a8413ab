-- uses: tagged_logs, pool_cursors
SELECT chain_name, pool_address, block_height, transaction_hash,
    CAST(transaction_index AS BIGINT) AS transaction_index, CAST(log_index AS BIGINT) AS log_index
FROM tagged_logs
LEFT JOIN pool_cursors USING (chain_name, pool_address)
WHERE block_height > coalesce(decoded, -1)
