-- uses: screened_logs
SELECT 'lp_' || lower(event_name) || '_events' AS event_table, chain_name, count(*) AS n_rows
FROM screened_logs
WHERE reason IS NULL AND event_name IN ('Mint', 'Burn', 'Swap', 'Initialize')
GROUP BY ALL
