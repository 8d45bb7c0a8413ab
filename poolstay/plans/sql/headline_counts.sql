-- uses: lp_positions
SELECT count(*) AS n_lps, count(*) FILTER (status = 1) AS n_exited, count(*) FILTER (status = 0) AS n_active
FROM lp_positions
