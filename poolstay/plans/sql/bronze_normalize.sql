-- uses: tagged_logs
SELECT DISTINCT * REPLACE (
    nullif(topic0, 'None') AS topic0, nullif(topic1, 'None') AS topic1, nullif(topic2, 'None') AS topic2,
    nullif(topic3, 'None') AS topic3, nullif(data, 'None') AS data)
FROM tagged_logs
