-- uses: decoded_logs
SELECT event_name, block_number, transaction_hash, log_index, timestamp, chain_name, pool_address,
    owner, amount, amount0, amount1, sqrt_price_x96
FROM decoded_logs l
WHERE EXISTS (FROM tracked_pools t WHERE t.chain_name = l.chain_name AND lower(t.pool_address) = l.pool_address)
