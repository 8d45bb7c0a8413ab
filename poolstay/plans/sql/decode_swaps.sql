-- uses: log_words
SELECT block_number, transaction_hash, transaction_index, log_index, timestamp, chain_name, pool_address,
    t1.address_value AS sender, t2.address_value AS recipient, w0.signed_value AS amount0, w1.signed_value AS amount1,
    w2.unsigned_value AS sqrt_price_x96, w3.unsigned_value AS liquidity, w4.signed_value AS tick
FROM log_words
WHERE event_name = 'Swap' AND good_topics >= 2 AND good_words >= 5
