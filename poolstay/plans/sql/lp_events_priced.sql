-- uses: stage_lp_events, priced_swaps
SELECT chain_name, pool_address, position_key, event_type, block_number, transaction_index, log_index, price,
    CAST(amount0_raw AS DOUBLE) * price + CAST(amount1_raw AS DOUBLE) AS value_token1
FROM (
    SELECT *, (
        SELECT last(s.price ORDER BY s.block_number, s.transaction_index, s.log_index, s.price)
        FROM priced_swaps s
        WHERE s.chain_name = e.chain_name AND s.pool_address = e.pool_address AND s.price IS NOT NULL
            AND list_count([s.block_number, s.transaction_index, s.log_index]) = 3
            AND list_count([e.block_number, e.transaction_index, e.log_index]) = 3
            AND [s.block_number, s.transaction_index, s.log_index] < [e.block_number, e.transaction_index, e.log_index]
    ) AS price
    FROM stage_lp_events e)
