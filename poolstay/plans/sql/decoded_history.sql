SELECT *,
    TRY_CAST(regexp_extract(log_index, '^(-?[0-9]+|0x[0-9a-fA-F]+)$') AS BIGINT) AS log_number,
    TRY_CAST(regexp_extract(block_number, '^(-?[0-9]+|0x[0-9a-fA-F]+)$') AS BIGINT) AS block_height,
    TRY_CAST(regexp_extract(timestamp, '^(-?[0-9]+|0x[0-9a-fA-F]+)$') AS BIGINT) AS block_timestamp
FROM (
    SELECT 'lp_mint_events' AS source_table, *, [*COLUMNS(*)] AS whole_row FROM lp_mint_events
    UNION ALL BY NAME SELECT 'lp_burn_events' AS source_table, *, [*COLUMNS(*)] AS whole_row FROM lp_burn_events
    UNION ALL BY NAME SELECT 'lp_swap_events' AS source_table, *, [*COLUMNS(*)] AS whole_row FROM lp_swap_events)
