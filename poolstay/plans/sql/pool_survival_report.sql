-- uses: survival_summaries
SELECT (FROM busiest_address) AS pool_address, * EXCLUDE (scope) FROM survival_summaries WHERE scope = 'busiest address'
