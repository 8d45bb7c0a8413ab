-- uses: named_logs
SELECT chain_name, pool_address, topic0, event_name, count(*) AS n_logs
FROM named_logs
GROUP BY ALL
