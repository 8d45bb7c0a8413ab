-- uses: stage_lp_events, pool_prices_usd
WITH payouts AS (
    SELECT DISTINCT 'Collect' AS event_type, transaction_hash, chain_name, pool_address,
        lower(COLUMNS(['owner', 'recipient'])),
        TRY_CAST(regexp_extract(COLUMNS('_number|_index|timestamp|tick_'), '^(-?[0-9]+|0x[0-9a-fA-F]+)$') AS BIGINT),
        CAST(0::BIGNUM + CAST(nullif(regexp_extract(COLUMNS('amount'), '^-?[0-9]{1,78}$'), '') AS BIGNUM) AS VARCHAR)
    FROM lp_collect_events
    UNION ALL BY NAME
    SELECT DISTINCT * FROM stage_lp_events WHERE event_type = 'Burn'
), fees AS (
    SELECT chain_name, pool_address,
        md5(array_to_string([
            coalesce(part, '_dbt_utils_surrogate_key_null_')
            FOR part IN [chain_name, pool_address, owner, CAST(tick_lower AS VARCHAR), CAST(tick_upper AS VARCHAR)]
        ], '-')) AS position_key,
        owner, tick_lower, tick_upper,
        count(*) FILTER (event_type = 'Collect') AS n_collects, count(*) FILTER (event_type = 'Burn') AS n_burns,
        CAST(sum(coalesce(amount0, '0')::BIGNUM) - sum(coalesce(amount0_raw, '0')::BIGNUM) AS VARCHAR) AS fees0,
        CAST(sum(coalesce(amount1, '0')::BIGNUM) - sum(coalesce(amount1_raw, '0')::BIGNUM) AS VARCHAR) AS fees1,
        max(timestamp) AS last_collect_timestamp
    FROM payouts
    GROUP BY chain_name, pool_address, owner, tick_lower, tick_upper
)
SELECT f.*,
    CASE WHEN fees0::DOUBLE >= 0 AND fees1::DOUBLE >= 0
        THEN fees0::DOUBLE * unit0_usd + fees1::DOUBLE * unit1_usd END AS fees_usd
FROM fees f
LEFT JOIN pool_prices_usd p ON p.chain_name = f.chain_name AND p.pool_address = f.pool_address
    AND event_date - DATE '1970-01-01' = last_collect_timestamp // 86400
