-- uses: logrank_tests
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY p_value) AS place, count(p_value) OVER () AS m
    FROM logrank_tests
    WHERE scope = 'pool' AND baseline = 'pre_campaign')
SELECT chain_name, pool_address, arm AS lp_cohort, n_lps, n_baseline, observed, expected, chi_square, p_value,
    (SELECT min(b.p_value * b.m / b.place) FROM ranked b WHERE b.place >= a.place) AS q_value
FROM ranked a
