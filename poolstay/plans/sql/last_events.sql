-- uses: stage_lp_events
SELECT chain_name, pool_address, owner, max(block_timestamp) AS last_event_timestamp FROM stage_lp_events GROUP BY ALL
