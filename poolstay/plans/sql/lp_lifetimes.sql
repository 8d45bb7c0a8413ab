-- uses: assemble_lps
SELECT * EXCLUDE (first_mint_timestamp, last_event_timestamp, horizon_timestamp),
    total_positions - active_positions AS closed_positions,
    CAST(closed_positions = total_positions AS INTEGER) AS status,
    first_mint_timestamp,
    if(status = 1, last_event_timestamp, horizon_timestamp) AS exit_timestamp,
    exit_timestamp - first_mint_timestamp AS duration_seconds
FROM assemble_lps
