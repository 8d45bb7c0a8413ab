-- uses: survival_curves, logrank_tests
SELECT s.scope, segment, coalesce(s.n_lps, 0) AS n_lps, n_exited, n_active, median_days, chi_square, p_value, significant
FROM (
    SELECT scope, segment, max(n_lps) AS n_lps,
        CAST(coalesce(sum(exits), 0) AS BIGINT) AS n_exited, CAST(coalesce(sum(censored), 0) AS BIGINT) AS n_active,
        min(duration_days) FILTER (survival <= 0.5 + 1e-12) AS median_days
    FROM (
        FROM survival_curves WHERE chain_name IS NULL
        UNION ALL BY NAME SELECT unnest(['everyone', 'busiest address']) AS scope, 'all' AS segment)
    GROUP BY ALL) s
LEFT JOIN logrank_tests t ON t.scope = s.scope AND arm = segment AND baseline = 'pre_campaign'
