-- uses: lp_positions
SELECT chain_name, pool_address, lp_cohort, n_lps,
    CAST(((COLUMNS('retention') * 100000 // n_lps + 5) // 10) * 0.01 AS DECIMAL(5, 2))
FROM (
    SELECT chain_name, pool_address, lp_cohort, count(*) AS n_lps,
        count(*) FILTER (status = 0 OR duration_seconds >= 7 * 86400) AS retention_7d,
        count(*) FILTER (status = 0 OR duration_seconds >= 30 * 86400) AS retention_30d
    FROM lp_positions
    GROUP BY ALL)
