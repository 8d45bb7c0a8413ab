SELECT chain_name, lower(sender) AS sender, count(*) AS n_swaps,
    CAST(sum(count(*)) OVER (PARTITION BY chain_name) AS BIGINT) AS n_chain_swaps
FROM lp_swap_events
WHERE sender IS NOT NULL
GROUP BY chain_name, lower(sender)
QUALIFY n_swaps * 100 >= n_chain_swaps
