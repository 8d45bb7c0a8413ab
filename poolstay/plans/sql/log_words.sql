-- uses: screened_logs, word_values
SELECT CAST(block_height AS VARCHAR) AS block_number, transaction_hash, transaction_index, log_index,
    CAST(block_timestamp AS VARCHAR) AS timestamp, chain_name, pool_address,
    event_name, good_topics, good_words, t1, t2, t3, w0, w1, w2, w3, w4
FROM screened_logs
LEFT JOIN word_values t1 ON t1.word = substr(topic1, 3)
LEFT JOIN word_values t2 ON t2.word = substr(topic2, 3)
LEFT JOIN word_values t3 ON t3.word = substr(topic3, 3)
LEFT JOIN word_values w0 ON w0.word = substr(data, 3, 64)
LEFT JOIN word_values w1 ON w1.word = substr(data, 67, 64)
LEFT JOIN word_values w2 ON w2.word = substr(data, 131, 64)
LEFT JOIN word_values w3 ON w3.word = substr(data, 195, 64)
LEFT JOIN word_values w4 ON w4.word = substr(data, 259, 64)
WHERE block_timestamp IS NOT NULL
