-- uses: stage_swaps, campaign_retention
WITH nulls AS (
    SELECT 'stage_lp_events' AS model, count(*) - count(COLUMNS([
        'transaction_hash', 'log_index', 'block_timestamp', 'event_type', 'owner', 'position_key', 'liquidity_delta']))
    FROM stage_lp_events
    UNION ALL BY NAME
    SELECT 'stage_swaps' AS model, count(*) - count(COLUMNS(['transaction_hash', 'sqrt_price_x96'])) FROM stage_swaps
    UNION ALL BY NAME
    SELECT 'stage_campaigns' AS model,
        count(*) - count(COLUMNS(['campaign_id', 'start_timestamp', 'end_timestamp', 'campaign_duration_days']))
    FROM stage_campaigns
    UNION ALL BY NAME
    SELECT 'lp_positions' AS model, count(*) - count(COLUMNS([
        'owner', 'status', 'total_positions', 'first_mint_timestamp', 'exit_timestamp', 'duration_seconds', 'lp_cohort']))
    FROM lp_positions
    UNION ALL BY NAME
    SELECT 'campaign_retention' AS model, count(*) - count(COLUMNS(['pool_address', 'n_lps_total']))
    FROM campaign_retention
)
SELECT *, n_failures = 0 AS passed
FROM (
    SELECT model, 'not_null' AS check_name, column_name, n_failures
    FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (model)) INTO NAME column_name VALUE n_failures)
    UNION ALL SELECT 'stage_campaigns', 'unique', 'campaign_id', count(*)
    FROM (SELECT campaign_id FROM stage_campaigns GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'lp_positions', 'unique', 'owner', count(*)
    FROM (SELECT chain_name, pool_address, owner FROM lp_positions GROUP BY ALL HAVING count(owner) > 1)
    UNION ALL SELECT 'campaign_retention', 'unique', 'pool_address', count(*)
    FROM (SELECT chain_name, pool_address FROM campaign_retention GROUP BY ALL HAVING count(pool_address) > 1)
    UNION ALL SELECT 'stage_lp_events', 'accepted_values', 'event_type', count(DISTINCT event_type)
    FROM stage_lp_events WHERE event_type NOT IN ('Mint', 'Burn')
    UNION ALL SELECT 'lp_positions', 'accepted_values', 'status', count(DISTINCT status)
    FROM lp_positions WHERE status NOT IN (0, 1)
    UNION ALL SELECT 'lp_positions', 'accepted_values', 'lp_cohort', count(DISTINCT lp_cohort)
    FROM lp_positions WHERE lp_cohort NOT IN ('pre_campaign', 'during_campaign', 'post_campaign'))
