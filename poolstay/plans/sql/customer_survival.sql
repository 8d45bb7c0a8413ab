WITH lifetimes AS (
    SELECT c_mktsegment, horizon - last_day > 180 AS exited, if(exited, last_day, horizon) - first_day AS days
    FROM customer
    JOIN (
        SELECT o_custkey, CAST(min(o_orderdate) AS DATE) AS first_day, CAST(max(o_orderdate) AS DATE) AS last_day,
            max(last_day) OVER () AS horizon
        FROM orders
        WHERE o_orderdate IS NOT NULL
        GROUP BY o_custkey) ON o_custkey = c_custkey),
counted AS (
    SELECT t.c_mktsegment, CAST(t.days AS INTEGER) AS duration_days, count(*) AS at_risk,
        count(*) FILTER (l.days = t.days AND exited) AS exits, count(*) FILTER (l.days = t.days AND NOT exited) AS censored
    FROM (SELECT c_mktsegment, days FROM lifetimes UNION SELECT c_mktsegment, 0 FROM lifetimes) t
    JOIN lifetimes l ON l.c_mktsegment IS NOT DISTINCT FROM t.c_mktsegment AND l.days >= t.days
    GROUP BY t.c_mktsegment, t.days)
SELECT *, product(1 - exits / at_risk) OVER (PARTITION BY c_mktsegment ORDER BY duration_days) AS survival FROM counted
