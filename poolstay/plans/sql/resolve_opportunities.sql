SELECT *, (
    SELECT id FROM opportunities o
    WHERE o.chain_name = url_chain AND o.type = url_type AND lower(o.explorer_address) = lower(url_address)
    ORDER BY pos, id
    LIMIT 1) AS opportunity_id
FROM (
    SELECT * EXCLUDE (parts), parts[-3] AS url_chain,
        CASE WHEN len(parts) >= 3 THEN parts[-2] END AS url_type,
        CASE WHEN len(parts) >= 3 THEN parts[-1] END AS url_address
    FROM (
        SELECT DISTINCT chain_name, lower(pool_address) AS pool_address, opportunity_url,
            string_split(opportunity_url, '/') AS parts
        FROM tracked_pools
        WHERE opportunity_url IS NOT NULL))
