-- uses: stage_lp_events
SELECT chain_name, pool_address, owner, min(block_timestamp) AS first_mint_timestamp
FROM stage_lp_events
WHERE event_type = 'Mint'
GROUP BY ALL
