-- uses: survival_curves
SELECT chain_name, pool_address, segment AS lp_cohort, duration_seconds, at_risk, exits, censored, survival
FROM survival_curves
WHERE scope = 'pool' AND segment != 'all'
