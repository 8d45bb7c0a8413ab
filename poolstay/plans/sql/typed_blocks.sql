SELECT chain_name,
    TRY_CAST(regexp_extract(number, '^(-?[0-9]+|0x[0-9a-fA-F]+)$') AS BIGINT) AS block_height,
    TRY_CAST(regexp_extract(timestamp, '^(-?[0-9]+|0x[0-9a-fA-F]+)$') AS BIGINT) AS block_timestamp
FROM raw_blocks
