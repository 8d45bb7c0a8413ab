-- uses: named_logs, typed_blocks
SELECT l.*, b.block_timestamp,
    CASE
        WHEN regexp_full_match(topic1, '0x[0-9a-fA-F]{64}') IS NOT TRUE THEN 0
        WHEN regexp_full_match(topic2, '0x[0-9a-fA-F]{64}') IS NOT TRUE THEN 1
        WHEN regexp_full_match(topic3, '0x[0-9a-fA-F]{64}') IS NOT TRUE THEN 2
        ELSE 3
    END AS good_topics,
    coalesce(length(regexp_extract(data, '^0x([0-9a-fA-F]*)', 1)) // 64, 0) AS good_words,
    CASE
        WHEN b.block_timestamp IS NULL THEN 'no_block_time'
        WHEN good_topics < MAP {'Mint': 3, 'Burn': 3, 'Swap': 2}[event_name] THEN 'bad_topic'
        WHEN good_words < MAP {'Mint': 4, 'Burn': 3, 'Swap': 5, 'Initialize': 2}[event_name] THEN 'bad_data'
    END AS reason
FROM named_logs l
LEFT JOIN (SELECT chain_name, block_height, min(block_timestamp) AS block_timestamp FROM typed_blocks GROUP BY ALL) b
    USING (chain_name, block_height)
