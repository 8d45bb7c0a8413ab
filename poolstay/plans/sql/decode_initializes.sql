-- uses: log_words
SELECT block_number, transaction_hash, transaction_index, log_index, timestamp, chain_name, pool_address,
    w0.unsigned_value AS sqrt_price_x96, w1.signed_value AS tick
FROM log_words
WHERE event_name = 'Initialize' AND good_words >= 2
