-- uses: lp_positions, incentive_periods
WITH rates AS (
    SELECT chain_name, lp_cohort, count(*) FILTER (treated) AS n_treated, count(*) FILTER (NOT treated) AS n_control,
        avg(kept) FILTER (treated) AS treated_rate, avg(kept) FILTER (NOT treated) AS control_rate
    FROM (
        SELECT *, if(status = 0 OR duration_seconds >= 30 * 86400, 1, 0) AS kept,
            EXISTS (FROM incentive_periods p WHERE (p.chain_name, p.pool_address) = (l.chain_name, l.pool_address)) AS treated
        FROM lp_positions l)
    GROUP BY ALL)
SELECT * REPLACE (if(abs(effect) < 1e-12, 0, effect) AS effect)
FROM (
    SELECT a.*, (a.treated_rate - a.control_rate) - (b.treated_rate - b.control_rate) AS effect
    FROM rates a
    LEFT JOIN rates b ON a.chain_name = b.chain_name AND b.lp_cohort = 'pre_campaign' AND a.lp_cohort != b.lp_cohort)
