-- uses: survival_curves
SELECT segment AS lp_cohort, n_lps, duration_seconds, duration_days, at_risk, exits, censored, survival, ci_lower, ci_upper
FROM survival_curves
WHERE scope = 'everyone' AND segment != 'all'
