-- uses: incentive_periods, pool_tvl_daily, pool_prices_usd
SELECT *, budget_usd * 31536000 / nullif(period_end::DOUBLE - period_start, 0) / nullif(tvl_during_usd, 0) AS reward_apr,
    if(abs(tvl_during_usd - tvl_before_usd) < 1e-6 * tvl_before_usd, 0, tvl_during_usd - tvl_before_usd)
        / nullif(budget_usd, 0) AS lift_per_usd,
    if(abs(tvl_after_usd - tvl_before_usd) < 1e-6 * tvl_before_usd, 0, tvl_after_usd - tvl_before_usd)
        / nullif(budget_usd, 0) AS kept_per_usd
FROM (
    SELECT chain_name, pool_address, period_start, period_end, budget_usd,
        avg(usd) FILTER (first_day - day BETWEEN 1 AND 30) AS tvl_before_usd,
        avg(usd) FILTER (day BETWEEN first_day AND last_day) AS tvl_during_usd,
        avg(usd) FILTER (day - last_day BETWEEN 1 AND 30) AS tvl_after_usd
    FROM (SELECT *, floor(period_start / 86400) AS first_day, floor(period_end / 86400) AS last_day FROM incentive_periods)
    NATURAL LEFT JOIN (
        SELECT chain_name, pool_address, event_date - DATE '1970-01-01' AS day, tvl_token1 * unit1_usd AS usd
        FROM pool_tvl_daily NATURAL JOIN pool_prices_usd)
    GROUP BY ALL)
