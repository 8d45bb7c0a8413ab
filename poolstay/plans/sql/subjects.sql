-- uses: lp_positions
FROM lp_positions WHERE duration_seconds IS NOT NULL
