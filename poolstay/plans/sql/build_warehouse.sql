-- uses: stage_swaps, campaign_retention
SELECT 'stage_lp_events' AS model, 'staging' AS layer, 'view' AS kind, count(*) AS n_rows, 17 AS n_columns
FROM stage_lp_events
UNION ALL SELECT 'stage_swaps', 'staging', 'view', count(*), 14 FROM stage_swaps
UNION ALL SELECT 'stage_campaigns', 'staging', 'view', count(*), 10 FROM stage_campaigns
UNION ALL SELECT 'lp_positions', 'marts', 'table', count(*), 11 FROM lp_positions
UNION ALL SELECT 'campaign_retention', 'marts', 'table', count(*), 15 FROM campaign_retention
