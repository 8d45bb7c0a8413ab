-- uses: first_mints, stage_campaigns
SELECT *,
    CASE
        WHEN first_mint_timestamp >= ANY (SELECT start_timestamp FROM stage_campaigns)
            AND first_mint_timestamp <= ANY (SELECT end_timestamp FROM stage_campaigns) THEN 'during_campaign'
        WHEN first_mint_timestamp < (SELECT min(start_timestamp) FROM stage_campaigns) THEN 'pre_campaign'
        ELSE 'post_campaign'
    END AS lp_cohort
FROM first_mints
WHERE owner IS NOT NULL
