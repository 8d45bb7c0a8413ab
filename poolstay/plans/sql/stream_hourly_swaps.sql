-- uses: priced_swaps
SELECT chain_name, pool_address, block_timestamp - block_timestamp % 3600 AS hour_start, count(*) AS n_swaps,
    count(*) FILTER (CAST(amount0 AS DOUBLE) > 0) AS n_token0_in, coalesce(sum(abs(CAST(amount1 AS DOUBLE))), 0) AS volume1,
    min(price) AS low_price, max(price) AS high_price
FROM priced_swaps
WHERE block_timestamp IS NOT NULL
GROUP BY ALL
