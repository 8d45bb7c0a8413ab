-- uses: subjects, busiest_address
-- Each subject once for every population that is analysed.
SELECT scope, CASE WHEN scope IN ('chain', 'pool') THEN chain_name END AS chain_name,
    CASE WHEN scope = 'pool' THEN pool_address END AS pool_address, lp_cohort, status, duration_seconds
FROM (SELECT *, unnest(['everyone', 'chain', 'pool', 'busiest address']) AS scope FROM subjects) s
WHERE scope != 'busiest address' OR s.pool_address = (FROM busiest_address)
