-- uses: survival_curves
SELECT chain_name, duration_seconds, survival, ci_lower, ci_upper
FROM survival_curves
WHERE scope = 'chain' AND segment = 'all'
