-- uses: lp_positions
FROM lp_positions
