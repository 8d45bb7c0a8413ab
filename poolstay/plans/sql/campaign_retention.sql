-- uses: cohort_retention, median_hold
WITH figures AS (FROM cohort_retention NATURAL JOIN median_hold)
SELECT chain_name, pool_address, n_lps_total,
    pre.n_lps AS n_lps_pre_campaign, during.n_lps AS n_lps_during_campaign, post.n_lps AS n_lps_post_campaign,
    during.retention_7d AS retention_7d_during, during.retention_30d AS retention_30d_during,
    during.median_hold_s AS median_hold_s_during,
    pre.retention_7d AS retention_7d_pre, pre.retention_30d AS retention_30d_pre, pre.median_hold_s AS median_hold_s_pre,
    post.retention_7d AS retention_7d_post, post.retention_30d AS retention_30d_post,
    post.median_hold_s AS median_hold_s_post
FROM (SELECT chain_name, pool_address, count(*) AS n_lps_total FROM lp_positions GROUP BY ALL)
LEFT JOIN (FROM figures WHERE lp_cohort = 'pre_campaign') pre USING (chain_name, pool_address)
LEFT JOIN (FROM figures WHERE lp_cohort = 'during_campaign') during USING (chain_name, pool_address)
LEFT JOIN (FROM figures WHERE lp_cohort = 'post_campaign') post USING (chain_name, pool_address)
