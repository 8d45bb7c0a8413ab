-- uses: lp_positions
SELECT from_chain, from_pool, to_chain, to_pool, count(*) AS n_moves, avg(gap) AS mean_gap_seconds
FROM (
    SELECT a.chain_name AS from_chain, a.pool_address AS from_pool, b.chain_name AS to_chain, b.pool_address AS to_pool,
        b.first_mint_timestamp - a.exit_timestamp AS gap
    FROM lp_positions a
    JOIN lp_positions b USING (owner)
    WHERE a.status = 1 AND (from_chain, from_pool) != (to_chain, to_pool) AND gap BETWEEN 0 AND 604800
    QUALIFY row_number() OVER (PARTITION BY owner, from_chain, from_pool ORDER BY gap, to_chain, to_pool) = 1)
GROUP BY ALL
