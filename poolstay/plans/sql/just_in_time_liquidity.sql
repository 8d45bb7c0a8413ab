-- uses: stage_lp_events, stage_swaps
SELECT chain_name, pool_address, position_key, block_number, owner,
    mint[2] AS mint_log_index, burn[2] AS burn_log_index, count(DISTINCT [transaction_index, log_index]) AS n_swaps
FROM (
    SELECT chain_name, pool_address, position_key, block_number, owner,
        min([transaction_index, log_index]) FILTER (event_type = 'Mint') AS mint,
        max([transaction_index, log_index]) FILTER (event_type = 'Burn') AS burn
    FROM stage_lp_events
    WHERE transaction_index IS NOT NULL AND log_index IS NOT NULL
    GROUP BY ALL)
JOIN stage_swaps USING (chain_name, pool_address, block_number)
WHERE transaction_index IS NOT NULL AND log_index IS NOT NULL
    AND mint < [transaction_index, log_index] AND [transaction_index, log_index] < burn
GROUP BY ALL
