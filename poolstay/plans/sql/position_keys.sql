-- uses: stage_lp_events
SELECT DISTINCT chain_name, pool_address, owner, tick_lower, tick_upper, position_key FROM stage_lp_events
