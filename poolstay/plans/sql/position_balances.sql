-- uses: stage_lp_events
SELECT chain_name, pool_address, position_key, owner, tick_lower, tick_upper, block_timestamp AS since,
    lead(block_timestamp, 1, 9223372036854775807) OVER history AS until,
    sum(sum(CAST(liquidity_delta AS BIGNUM))) OVER history AS balance
FROM stage_lp_events
WHERE block_timestamp IS NOT NULL AND liquidity_delta IS NOT NULL
GROUP BY chain_name, pool_address, position_key, owner, tick_lower, tick_upper, block_timestamp
WINDOW history AS (PARTITION BY position_key ORDER BY block_timestamp)
