-- uses: lp_positions
SELECT *, duration_seconds / 86400 AS duration_days FROM lp_positions
