-- uses: km_by_pool
SELECT *, n_retained / n_lps AS reported_rate, (
    SELECT arg_max(survival, duration_seconds) FROM km_by_pool c
    WHERE (c.chain_name, c.pool_address, c.lp_cohort) = (g.chain_name, g.pool_address, g.lp_cohort)
        AND c.duration_seconds < horizon_days * 86400) AS km_rate
FROM (
    SELECT chain_name, pool_address, lp_cohort, horizon_days, count(*) AS n_lps,
        count(*) FILTER (status = 0 OR duration_seconds >= horizon_days * 86400) AS n_retained,
        count(*) FILTER (status = 0 AND duration_seconds < horizon_days * 86400) AS n_too_young
    FROM (SELECT *, unnest([7, 30]) AS horizon_days FROM subjects)
    GROUP BY ALL) g
