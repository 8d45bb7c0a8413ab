-- uses: km_by_cohort
SELECT s.chain_name, s.pool_address, s.owner, s.lp_cohort, s.duration_seconds, today.survival AS survival_now,
    1 - later.survival / today.survival AS exit_risk_30d
FROM subjects s
JOIN km_by_cohort today USING (lp_cohort, duration_seconds)
ASOF JOIN km_by_cohort later ON later.lp_cohort = s.lp_cohort AND s.duration_seconds + 30 * 86400 >= later.duration_seconds
WHERE s.status = 0
