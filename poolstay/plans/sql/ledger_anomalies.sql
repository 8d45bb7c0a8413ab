-- uses: running_liquidity
SELECT chain_name, pool_address, position_key, no_mint, coalesce(lowest < 0, false) AS overdrawn, bad_range, no_owner,
    CAST(lowest AS VARCHAR) AS lowest_liquidity, first_overdrawn_block
FROM (
    SELECT chain_name, pool_address, position_key, count(*) FILTER (event_type = 'Mint') = 0 AS no_mint,
        (tick_lower < tick_upper) IS NOT TRUE AS bad_range, owner IS NULL AS no_owner
    FROM stage_lp_events
    GROUP BY ALL)
JOIN (
    SELECT position_key, min(CAST(cumulative_liquidity AS BIGNUM)) AS lowest,
        first(block_number ORDER BY event_seq) FILTER (cumulative_liquidity LIKE '-%') AS first_overdrawn_block
    FROM running_liquidity
    GROUP BY ALL) USING (position_key)
WHERE no_mint OR overdrawn OR bad_range OR no_owner
