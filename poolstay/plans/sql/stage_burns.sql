-- uses: stage_lp_events
SELECT * EXCLUDE (position_key) FROM stage_lp_events WHERE event_type = 'Burn'
