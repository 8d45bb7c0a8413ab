-- uses: survival_summaries
SELECT * EXCLUDE (scope) FROM survival_summaries WHERE scope = 'everyone'
