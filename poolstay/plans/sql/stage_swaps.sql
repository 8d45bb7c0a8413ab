SELECT block_number, transaction_hash, transaction_index, log_index, timestamp AS block_timestamp,
    chain_name, pool_address, sender, recipient, amount0, amount1, sqrt_price_x96, liquidity, tick
FROM (
    SELECT transaction_hash, chain_name, pool_address, lower(COLUMNS(['sender', 'recipient'])),
        TRY_CAST(regexp_extract(COLUMNS('_number|_index|timestamp|tick'), '^(-?[0-9]+|0x[0-9a-fA-F]+)$') AS BIGINT),
        CAST(CAST(nullif(regexp_extract(COLUMNS('amount|price|liquidity'), '^-?[0-9]{1,78}$'), '') AS BIGNUM) AS VARCHAR)
    FROM lp_swap_events)
