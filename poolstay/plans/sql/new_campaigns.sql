-- uses: unstored_campaigns
SELECT * EXCLUDE (response_id, pos, fetched_at)
FROM unstored_campaigns
QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY fetched_at, response_id, pos) = 1
