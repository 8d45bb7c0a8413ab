-- uses: named_logs
SELECT topic0, count(*) AS n_rows
FROM raw_logs
WHERE topic0 IN (SELECT topic0 FROM named_logs WHERE event_name IS NULL)
GROUP BY ALL
