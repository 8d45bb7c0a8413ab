-- uses: stage_lp_events
SELECT chain_name, pool_address, position_key, owner, tick_lower, tick_upper, count(*) AS n_events,
    CAST(sum(CAST(liquidity_delta AS BIGNUM)) AS VARCHAR) AS cumulative_liquidity,
    coalesce(sum(CAST(liquidity_delta AS BIGNUM)) > 0, false) AS is_active,
    last(block_timestamp ORDER BY block_number, transaction_index, log_index, block_timestamp) AS block_timestamp
FROM stage_lp_events
GROUP BY chain_name, pool_address, position_key, owner, tick_lower, tick_upper
