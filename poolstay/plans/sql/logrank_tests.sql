-- uses: scoped_subjects
-- The p-value is the normal tail beyond z, integrated by Simpson's rule.
WITH pairs (arm, baseline) AS (
    VALUES ('during_campaign', 'pre_campaign'), ('post_campaign', 'pre_campaign'), ('post_campaign', 'during_campaign')),
risked AS (
    SELECT *, count(*) OVER remaining AS n, avg(CAST(lp_cohort = arm AS INTEGER)) OVER remaining AS f,
        sum(status) OVER (PARTITION BY scope, chain_name, pool_address, arm, baseline, duration_seconds) AS d
    FROM scoped_subjects
    JOIN pairs ON lp_cohort IN (arm, baseline)
    WINDOW remaining AS (PARTITION BY scope, chain_name, pool_address, arm, baseline ORDER BY duration_seconds DESC)),
totals AS (
    SELECT scope, chain_name, pool_address, arm, baseline,
        count(*) FILTER (lp_cohort = arm) AS n_lps, count(*) FILTER (lp_cohort = baseline) AS n_baseline,
        count(*) FILTER (lp_cohort = arm AND status = 1) AS observed, sum(status * f) AS expected,
        coalesce(sum(status * f * (1 - f) * (n - d) / (n - 1)) FILTER (n > 1), 0) AS variance
    FROM (
        FROM risked
        UNION ALL SELECT * REPLACE ('within pools' AS scope, NULL AS chain_name, NULL AS pool_address)
        FROM risked WHERE scope = 'pool')
    GROUP BY ALL
    HAVING n_lps > 0 AND n_baseline > 0),
statistics AS (
    SELECT *, (observed - expected) ** 2 / nullif(variance, 0) AS raw, if(raw < 1e-12, 0, raw) AS chi_square,
        sqrt(chi_square) AS z, 40 / (z + 4) / 4000 AS step
    FROM totals),
tails AS (
    SELECT *, sqrt(2 / pi()) * exp(-chi_square / 2) * step / 3 * list_sum([
        if(i = 0, 1, 2 + 2 * (i % 2)) * exp(-z * i * step - (i * step) ** 2 / 2) FOR i IN range(4000)]) AS tail
    FROM statistics)
SELECT *, if(tail < 1e-300, 0, tail) AS p_value, tail < 0.05 AS significant FROM tails
