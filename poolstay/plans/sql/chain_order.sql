-- uses: bronze_normalize
SELECT chain_name, pool_address,
    row_number() OVER (
        PARTITION BY chain_name, pool_address
        ORDER BY block_height, CAST(l.transaction_index AS BIGINT), CAST(l.log_index AS BIGINT), transaction_hash
    ) AS log_seq,
    block_height AS block_number, CAST(l.transaction_index AS BIGINT) AS transaction_index,
    CAST(l.log_index AS BIGINT) AS log_index, transaction_hash
FROM bronze_normalize l
