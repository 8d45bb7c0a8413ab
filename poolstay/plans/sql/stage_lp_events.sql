SELECT block_number, transaction_hash, transaction_index, log_index, timestamp AS block_timestamp,
    chain_name, pool_address, event_type, owner, sender, tick_lower, tick_upper,
    CAST(amount AS VARCHAR) AS liquidity_raw,
    CAST(CASE event_type WHEN 'Mint' THEN amount ELSE -amount END AS VARCHAR) AS liquidity_delta,
    CAST(amount0 AS VARCHAR) AS amount0_raw, CAST(amount1 AS VARCHAR) AS amount1_raw,
    md5(array_to_string([
        coalesce(part, '_dbt_utils_surrogate_key_null_')
        FOR part IN [chain_name, pool_address, owner, CAST(tick_lower AS VARCHAR), CAST(tick_upper AS VARCHAR)]
    ], '-')) AS position_key
FROM (
    SELECT transaction_hash, chain_name, pool_address, event_type, lower(COLUMNS(['owner', 'sender'])),
        TRY_CAST(regexp_extract(COLUMNS('_number|_index|timestamp|tick_'), '^(-?[0-9]+|0x[0-9a-fA-F]+)$') AS BIGINT),
        CAST(nullif(regexp_extract(COLUMNS('amount'), '^-?[0-9]{1,78}$'), '') AS BIGNUM)
    FROM (
        SELECT *, 'Mint' AS event_type FROM lp_mint_events
        UNION ALL BY NAME SELECT *, 'Burn' AS event_type FROM lp_burn_events))
WHERE event_type = 'Mint' OR amount > 0
