-- uses: stage_swaps
SELECT CAST(COLUMNS(*) AS VARCHAR) FROM stage_swaps
