-- uses: position_balances, incentive_periods
SELECT * EXCLUDE (budget_usd),
    liquidity_seconds / sum(liquidity_seconds) OVER (PARTITION BY chain_name, pool_address, period_start) AS reward_share,
    reward_share * budget_usd AS reward_usd
FROM (
    SELECT chain_name, pool_address, period_start, owner, budget_usd,
        sum(CAST(balance AS DOUBLE) * (least(until, period_end) - greatest(since, period_start))) AS liquidity_seconds
    FROM position_balances
    JOIN incentive_periods USING (chain_name, pool_address)
    WHERE owner IS NOT NULL AND balance > 0 AND least(until, period_end) > greatest(since, period_start)
    GROUP BY ALL)
