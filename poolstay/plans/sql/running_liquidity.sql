-- uses: stage_lp_events
SELECT chain_name, pool_address, position_key, row_number() OVER history AS event_seq,
    block_number, transaction_index, log_index, liquidity_delta,
    CAST(sum(CAST(liquidity_delta AS BIGNUM)) OVER history AS VARCHAR) AS cumulative_liquidity
FROM stage_lp_events
WINDOW history AS (
    PARTITION BY chain_name, pool_address, position_key
    ORDER BY block_number, transaction_index, log_index, CAST(liquidity_delta AS BIGNUM) DESC
    ROWS UNBOUNDED PRECEDING)
