-- uses: decoded_history
SELECT source_table, chain_name, transaction_hash, log_number AS log_index,
    count(*) AS n_rows, count(DISTINCT whole_row) AS n_variants
FROM decoded_history
WHERE transaction_hash IS NOT NULL AND log_number IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
