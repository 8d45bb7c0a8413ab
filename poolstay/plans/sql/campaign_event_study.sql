-- uses: stage_lp_events, incentive_periods
WITH pairs AS (
    SELECT *, floor((CAST(block_timestamp AS HUGEINT) - anchor_time) / 86400) AS days
    FROM (
        SELECT *, unnest(['start', 'end']) AS anchor, unnest([period_start, period_end]) AS anchor_time
        FROM incentive_periods)
    JOIN stage_lp_events USING (chain_name, pool_address))
SELECT anchor, CAST(days AS INTEGER) AS day_offset,
    count(*) FILTER (event_type = 'Mint') AS n_mints, count(*) FILTER (event_type = 'Burn') AS n_burns,
    count(DISTINCT (chain_name, pool_address, owner)) FILTER (owner IS NOT NULL) AS n_lps
FROM (SELECT anchor, unnest(range(-30, 30)) AS days FROM (SELECT unnest(['start', 'end']) AS anchor))
LEFT JOIN pairs USING (anchor, days)
GROUP BY anchor, days
