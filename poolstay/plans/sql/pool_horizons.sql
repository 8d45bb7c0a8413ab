-- uses: stage_lp_events
SELECT chain_name, pool_address, max(block_timestamp) AS horizon_timestamp FROM stage_lp_events GROUP BY ALL
