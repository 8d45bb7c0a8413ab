-- uses: lp_positions, incentive_periods
SELECT chain_name, pool_address, owner, first_mint_timestamp, lp_cohort,
    CASE
        WHEN count(p.period_start) = 0 THEN 'no_campaign'
        WHEN bool_or(first_mint_timestamp BETWEEN p.period_start AND period_end) THEN 'during_campaign'
        WHEN bool_and(first_mint_timestamp < p.period_start) THEN 'pre_campaign'
        WHEN bool_and(first_mint_timestamp > period_end) THEN 'post_campaign'
        ELSE 'between_campaigns'
    END AS own_cohort,
    max(p.period_start) FILTER (p.period_start <= first_mint_timestamp) AS period_start
FROM lp_positions
LEFT JOIN incentive_periods p USING (chain_name, pool_address)
WHERE first_mint_timestamp IS NOT NULL
GROUP BY chain_name, pool_address, owner, first_mint_timestamp, lp_cohort
