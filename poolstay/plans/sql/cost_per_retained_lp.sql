-- uses: period_entrants
SELECT *, budget_usd / nullif(n_entrants, 0) AS usd_per_entrant, budget_usd / nullif(n_retained, 0) AS usd_per_retained
FROM (
    SELECT chain_name, pool_address, CAST(sum(n_campaigns) AS BIGINT) AS n_campaigns, sum(budget_usd) AS budget_usd,
        CAST(sum(n_entrants) AS BIGINT) AS n_entrants, CAST(sum(n_retained) AS BIGINT) AS n_retained
    FROM period_entrants
    GROUP BY ALL)
