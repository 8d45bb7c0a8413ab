-- uses: unstored_campaigns, resolve_opportunities
SELECT *, false AS is_new FROM raw_campaigns
UNION ALL
SELECT * EXCLUDE (response_id, pos, fetched_at), true
FROM unstored_campaigns
WHERE opportunity_id IN (SELECT opportunity_id FROM resolve_opportunities)
QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY fetched_at, response_id, pos) = 1
