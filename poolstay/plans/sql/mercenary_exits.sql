-- uses: period_entrants
SELECT * EXCLUDE (n_campaigns, budget_usd, n_retained), n_left_7d / nullif(n_at_end, 0) AS mercenary_share
FROM period_entrants
