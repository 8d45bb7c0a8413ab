-- uses: subjects
SELECT lp_cohort, week_no, count(*) FILTER (duration_seconds >= week_no * 604800) AS at_risk,
    count(*) FILTER (duration_seconds // 604800 = week_no AND status = 1) AS exits,
    count(*) FILTER (duration_seconds // 604800 = week_no AND status = 0) AS censored,
    CAST(sum(least(greatest(duration_seconds - week_no * 604800, 0), 604800)) AS BIGINT) AS exposure_seconds,
    exits * 86400 / nullif(exposure_seconds, 0) AS hazard_per_day
FROM (SELECT lp_cohort, unnest(range(max(duration_seconds) // 604800 + 1)) AS week_no FROM subjects GROUP BY lp_cohort)
JOIN subjects USING (lp_cohort)
GROUP BY lp_cohort, week_no
