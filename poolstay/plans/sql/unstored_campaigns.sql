-- uses: flatten_campaigns
SELECT f.*, p.fetched_at
FROM flatten_campaigns f
JOIN campaign_payloads p USING (response_id)
WHERE campaign_id IS NOT NULL AND NOT EXISTS (FROM raw_campaigns c WHERE c.campaign_id = f.campaign_id)
