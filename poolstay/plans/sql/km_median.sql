-- uses: km_by_pool
SELECT chain_name, pool_address, lp_cohort, max(at_risk) AS n_lps, CAST(sum(exits) AS BIGINT) AS n_exited,
    min(duration_seconds) FILTER (survival <= 0.75 + 1e-12) AS q25_seconds,
    min(duration_seconds) FILTER (survival <= 0.5 + 1e-12) AS median_seconds,
    min(duration_seconds) FILTER (survival <= 0.25 + 1e-12) AS q75_seconds
FROM km_by_pool
GROUP BY ALL
