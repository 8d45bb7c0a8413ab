-- uses: bronze_normalize, word_values
SELECT chain_name, transaction_hash, CAST(log_index AS BIGINT) AS log_index, CAST(i AS INTEGER) AS word_index,
    length(substr(data, 3 + 64 * i, 64)) = 64 AS is_complete, unsigned_value, signed_value, address_value
FROM (
    SELECT *, unnest(range(greatest((length(data) + 61) // 64, 1))) AS i
    FROM bronze_normalize
    WHERE starts_with(data, '0x'))
LEFT JOIN word_values ON word = substr(data, 3 + 64 * i, 64)
