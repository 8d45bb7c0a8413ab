-- uses: lp_positions
SELECT chain_name, pool_address, lp_cohort, median(duration_seconds) FILTER (status = 1) AS median_hold_s
FROM lp_positions
GROUP BY ALL
