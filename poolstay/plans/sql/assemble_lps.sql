-- uses: position_counts, first_mints, last_events, pool_horizons
FROM position_counts NATURAL JOIN first_mints NATURAL JOIN last_events NATURAL JOIN pool_horizons
