-- uses: scoped_subjects
WITH members AS (SELECT *, unnest(['all', lp_cohort]) AS segment FROM scoped_subjects),
counted AS (
    SELECT scope, chain_name, pool_address, segment, duration_seconds,
        count(*) FILTER (status = 1) AS exits, count(*) FILTER (status = 0) AS censored
    FROM (FROM members UNION ALL BY NAME SELECT scope, chain_name, pool_address, segment, 0 AS duration_seconds FROM members)
    GROUP BY ALL),
risked AS (
    SELECT *, CAST(sum(exits + censored) OVER (
        PARTITION BY scope, chain_name, pool_address, segment ORDER BY duration_seconds DESC) AS BIGINT) AS at_risk
    FROM counted),
estimated AS (
    SELECT *, max(at_risk) OVER curve AS n_lps, product(1 - exits / at_risk) OVER curve AS survival,
        1.959963984540054 * sqrt(sum(exits / (at_risk * nullif(at_risk - exits, 0))) OVER curve) AS margin
    FROM risked
    WINDOW curve AS (PARTITION BY scope, chain_name, pool_address, segment ORDER BY duration_seconds))
SELECT *, duration_seconds / 86400 AS duration_days,
    CASE WHEN survival IN (0, 1) THEN survival ELSE survival ** exp(-margin / ln(survival)) END AS ci_lower,
    CASE WHEN survival IN (0, 1) THEN survival ELSE survival ** exp(margin / ln(survival)) END AS ci_upper
FROM estimated
