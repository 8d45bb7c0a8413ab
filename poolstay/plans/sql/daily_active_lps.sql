-- uses: lp_spells
SELECT chain_name, pool_address, DATE '1970-01-01' + CAST(day AS INTEGER) AS event_date,
    count(*) FILTER (start_timestamp // 86400 = day AND spell_no = 1) AS n_new,
    count(*) FILTER (start_timestamp // 86400 = day AND spell_no > 1) AS n_returned,
    count(*) FILTER (end_timestamp // 86400 = day) AS n_left,
    count(*) FILTER (start_timestamp // 86400 <= day AND (end_timestamp // 86400 <= day) IS NOT TRUE) AS n_active
FROM (
    SELECT chain_name, pool_address,
        unnest(range(min(start_timestamp) // 86400, max(coalesce(end_timestamp, start_timestamp)) // 86400 + 1)) AS day
    FROM lp_spells
    GROUP BY chain_name, pool_address)
JOIN lp_spells USING (chain_name, pool_address)
GROUP BY chain_name, pool_address, day
