-- uses: km_by_cohort
WITH areas AS (
    SELECT lp_cohort, horizon_days, n_lps,
        sum(survival * (least(next_days, horizon_days) - least(duration_days, horizon_days))) AS mean_stay_days
    FROM (SELECT *, lead(duration_days) OVER (PARTITION BY lp_cohort ORDER BY duration_days) AS next_days FROM km_by_cohort),
        (SELECT unnest([7, 30, 90]) AS horizon_days)
    GROUP BY ALL)
SELECT a.*, a.mean_stay_days - b.mean_stay_days AS gain_days
FROM areas a
LEFT JOIN areas b ON a.horizon_days = b.horizon_days AND b.lp_cohort = 'pre_campaign' AND a.lp_cohort != b.lp_cohort
