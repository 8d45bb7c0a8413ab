-- uses: lp_positions
SELECT pool_address FROM lp_positions GROUP BY ALL ORDER BY count(*) DESC, pool_address LIMIT 1
