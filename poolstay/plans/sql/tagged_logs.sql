SELECT *, lower(address) AS pool_address, CAST(block_number AS BIGINT) AS block_height
FROM raw_logs
