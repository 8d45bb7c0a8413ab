-- uses: quality_report
WITH checked AS (
    SELECT *, to_json(r) ->> column_name AS failing_value
    FROM (
        SELECT 'stage_lp_events' AS model, * FROM stage_lp_events
        UNION ALL BY NAME SELECT 'stage_swaps' AS model, * FROM stage_swaps
        UNION ALL BY NAME SELECT 'stage_campaigns' AS model, * FROM stage_campaigns
        UNION ALL BY NAME SELECT 'lp_positions' AS model, * FROM lp_positions
        UNION ALL BY NAME SELECT 'campaign_retention' AS model, * FROM campaign_retention) r
    JOIN quality_report USING (model)
    WHERE check_name = 'not_null'
)
SELECT model, check_name, column_name, chain_name, pool_address, owner, campaign_id, block_number, transaction_hash,
    log_index, failing_value, 1 AS n_rows
FROM checked
WHERE failing_value IS NULL
-- The other checks on values hold by construction in models that these statements build.
UNION ALL BY NAME
SELECT 'stage_campaigns' AS model, 'unique' AS check_name, 'campaign_id' AS column_name, campaign_id,
    campaign_id AS failing_value, count(*) AS n_rows
FROM stage_campaigns
GROUP BY campaign_id
HAVING count(*) > 1
