-- uses: subjects
SELECT segment, CAST(tick AS INTEGER) AS tick_days, count(*) FILTER (duration_seconds > tick * 86400) AS at_risk,
    count(*) FILTER (duration_seconds <= tick * 86400 AND status = 1) AS exits,
    count(*) FILTER (duration_seconds <= tick * 86400 AND status = 0) AS censored
FROM (
    SELECT *, unnest(range(0, (SELECT CAST(ceil(max(duration_seconds) / 86400) AS BIGINT) FROM subjects) + 30, 30)) AS tick
    FROM (SELECT *, unnest(['all', lp_cohort]) AS segment FROM subjects))
GROUP BY segment, tick
