-- uses: priced_swaps
SELECT chain_name, pool_address, DATE '1970-01-01' + CAST(block_timestamp // 86400 AS INTEGER) AS event_date,
    first(price ORDER BY block_timestamp, block_number, transaction_index, log_index, price) AS open_price,
    max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY block_timestamp, block_number, transaction_index, log_index, price) AS close_price,
    count(*) AS n_swaps,
    coalesce(CAST(sum(CAST(ltrim(amount0, '-') AS BIGNUM)) AS VARCHAR), '0') AS volume0,
    coalesce(CAST(sum(CAST(ltrim(amount1, '-') AS BIGNUM)) AS VARCHAR), '0') AS volume1
FROM priced_swaps
WHERE block_timestamp IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
