-- uses: log_words
SELECT block_number, transaction_hash, transaction_index, log_index, timestamp, chain_name, pool_address,
    w0.address_value AS sender, t1.address_value AS owner, t2.signed_value AS tick_lower, t3.signed_value AS tick_upper,
    w1.unsigned_value AS amount, w2.unsigned_value AS amount0, w3.unsigned_value AS amount1
FROM log_words
WHERE event_name = 'Mint' AND good_topics = 3 AND good_words >= 4
