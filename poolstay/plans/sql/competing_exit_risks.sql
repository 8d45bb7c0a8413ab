-- uses: km_by_cohort, subjects, incentive_periods
WITH destinations AS (
    SELECT a.lp_cohort, a.duration_seconds, b.chain_name, b.pool_address, b.first_mint_timestamp AS entered
    FROM subjects a
    LEFT JOIN lp_positions b ON a.owner = b.owner AND (a.chain_name, a.pool_address) != (b.chain_name, b.pool_address)
        AND b.first_mint_timestamp - a.exit_timestamp BETWEEN 0 AND 604800
    WHERE a.status = 1
    QUALIFY row_number() OVER (
        PARTITION BY a.owner, a.chain_name, a.pool_address ORDER BY entered, b.chain_name, b.pool_address) = 1
), causes AS (
    SELECT lp_cohort, duration_seconds, count(*) AS n,
        CASE WHEN entered IS NULL THEN 'gone' WHEN period_start IS NULL THEN 'to_other' ELSE 'to_rewards' END AS cause
    FROM destinations d
    LEFT JOIN incentive_periods p ON p.chain_name = d.chain_name AND p.pool_address = d.pool_address
        AND entered BETWEEN period_start AND period_end
    GROUP BY ALL
)
SELECT lp_cohort, cause, duration_seconds, at_risk, n AS exits,
    sum(n / at_risk * before) OVER (PARTITION BY lp_cohort, cause ORDER BY duration_seconds) AS incidence
FROM causes
JOIN (SELECT *, lag(survival, 1, 1) OVER (PARTITION BY lp_cohort ORDER BY duration_seconds) AS before FROM km_by_cohort)
    USING (lp_cohort, duration_seconds)
