-- uses: stage_campaigns, resolve_opportunities
WITH linked AS (
    SELECT chain_name, pool_address, campaign_id, min(start_timestamp) AS starts, max(end_timestamp) AS ends,
        coalesce(CAST(max(daily_rewards_usd) AS DOUBLE), 0) AS daily_usd
    FROM stage_campaigns
    JOIN resolve_opportunities USING (opportunity_id)
    WHERE start_timestamp <= end_timestamp
    GROUP BY ALL),
openings AS (
    SELECT DISTINCT chain_name, pool_address, starts AS period_start FROM linked a
    WHERE NOT EXISTS (
        FROM linked b
        WHERE (b.chain_name, b.pool_address) = (a.chain_name, a.pool_address) AND b.starts < a.starts AND b.ends >= a.starts))
SELECT c.chain_name, c.pool_address, period_start, max(ends) AS period_end, count(*) AS n_campaigns,
    sum(daily_usd * (CAST(ends AS HUGEINT) - starts) / 86400) AS budget_usd
FROM linked c
ASOF JOIN openings o ON c.chain_name = o.chain_name AND c.pool_address = o.pool_address AND c.starts >= o.period_start
GROUP BY ALL
