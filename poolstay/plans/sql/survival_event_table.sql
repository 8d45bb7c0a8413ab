-- uses: survival_curves
SELECT chain_name, duration_seconds, at_risk, exits, censored
FROM survival_curves
WHERE scope = 'chain' AND segment = 'all'
