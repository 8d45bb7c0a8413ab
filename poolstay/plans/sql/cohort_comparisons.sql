-- uses: logrank_tests
SELECT arm AS lp_cohort, n_lps, n_baseline, observed, expected, chi_square, p_value, significant
FROM logrank_tests
WHERE scope = 'everyone' AND baseline = 'pre_campaign'
