-- uses: stage_lp_events
WITH actions AS (
    SELECT *, block_timestamp - lag(block_timestamp) OVER (PARTITION BY chain_name, owner ORDER BY block_timestamp) AS pause
    FROM stage_lp_events
    WHERE owner IS NOT NULL AND block_timestamp IS NOT NULL)
SELECT chain_name, owner, min(block_timestamp) AS session_start, max(block_timestamp) AS session_end,
    count(*) FILTER (event_type = 'Mint') AS n_mints, count(*) FILTER (event_type = 'Burn') AS n_burns,
    count(DISTINCT pool_address) AS n_pools
FROM (
    SELECT *, count(*) FILTER (pause >= 1800) OVER (PARTITION BY chain_name, owner ORDER BY block_timestamp) AS session_no
    FROM actions)
GROUP BY chain_name, owner, session_no
