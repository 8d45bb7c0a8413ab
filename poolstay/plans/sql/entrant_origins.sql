-- uses: lp_positions, incentive_periods
WITH origins AS (
    SELECT a.chain_name, a.pool_address, a.first_mint_timestamp AS entered,
        CASE
            WHEN count(b.owner) = 0 THEN 'new'
            WHEN bool_or(b.status = 1 AND a.first_mint_timestamp - b.exit_timestamp BETWEEN 0 AND 604800) THEN 'moved'
            WHEN bool_or(b.status = 0 OR b.exit_timestamp > a.first_mint_timestamp) THEN 'expanded'
            ELSE 'returned'
        END AS origin
    FROM lp_positions a
    LEFT JOIN lp_positions b ON a.owner = b.owner AND b.first_mint_timestamp < a.first_mint_timestamp
    GROUP BY a.chain_name, a.pool_address, a.owner, a.first_mint_timestamp
)
SELECT p.chain_name, p.pool_address, period_start, period_end, count(origin) AS n_entrants,
    count(*) FILTER (origin = 'new') AS n_new, count(*) FILTER (origin = 'moved') AS n_moved,
    count(*) FILTER (origin = 'expanded') AS n_expanded, count(*) FILTER (origin = 'returned') AS n_returned,
    n_moved / nullif(n_entrants, 0) AS moved_share
FROM incentive_periods p
LEFT JOIN origins o ON p.chain_name = o.chain_name AND p.pool_address = o.pool_address
    AND entered BETWEEN period_start AND period_end
GROUP BY p.chain_name, p.pool_address, period_start, period_end
