-- uses: position_keys, position_balances, stage_swaps
WITH segments AS (
    SELECT chain_name, pool_address, tick, block_timestamp AS starts, lead(block_timestamp) OVER (
        PARTITION BY chain_name, pool_address
        ORDER BY block_timestamp, block_number, transaction_index, log_index, tick) AS ends
    FROM stage_swaps
    WHERE block_timestamp IS NOT NULL AND tick IS NOT NULL),
shared AS (
    SELECT position_key, least(until, ends) - greatest(since, starts) AS seconds,
        tick_lower <= tick AND tick < tick_upper AS inside
    FROM position_balances
    JOIN segments USING (chain_name, pool_address)
    WHERE balance > 0 AND since < ends AND starts < until)
SELECT chain_name, pool_address, position_key, CAST(coalesce(sum(seconds), 0) AS BIGINT) AS open_seconds,
    CAST(coalesce(sum(seconds) FILTER (inside), 0) AS BIGINT) AS in_range_seconds,
    in_range_seconds / nullif(open_seconds, 0) AS in_range_share
FROM position_keys
LEFT JOIN shared USING (position_key)
GROUP BY chain_name, pool_address, position_key
