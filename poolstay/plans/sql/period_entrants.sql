-- uses: lp_positions, incentive_periods
SELECT p.*, count(owner) AS n_entrants, count(*) FILTER (status = 0 OR exit_timestamp > period_end) AS n_at_end,
    count(*) FILTER (status = 1 AND exit_timestamp - period_end BETWEEN 1 AND 7 * 86400) AS n_left_7d,
    count(*) FILTER (status = 1 AND exit_timestamp - period_end BETWEEN 1 AND 30 * 86400) AS n_left_30d,
    count(*) FILTER (status = 0 OR duration_seconds >= 30 * 86400) AS n_retained
FROM incentive_periods p
LEFT JOIN lp_positions l ON l.chain_name = p.chain_name AND l.pool_address = p.pool_address
    AND first_mint_timestamp BETWEEN period_start AND period_end
GROUP BY ALL
