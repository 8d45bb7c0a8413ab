-- uses: stage_campaigns
SELECT min(start_timestamp) AS window_start, max(end_timestamp) AS window_end FROM stage_campaigns
