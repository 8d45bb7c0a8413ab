WITH quotes AS (
    SELECT chain_name, lower(token_address) AS token, CAST(quote_timestamp // 86400 AS INTEGER) AS day,
        last(price_usd ORDER BY quote_timestamp, price_usd) AS price
    FROM token_prices
    WHERE quote_timestamp IS NOT NULL AND isfinite(price_usd) AND price_usd > 0
    GROUP BY ALL
)
SELECT p.chain_name, pool_address, DATE '1970-01-01' + d.day AS event_date,
    a.price AS price0_usd, d.day - a.day AS age0_days, a.price / 10 ** decimals0 AS unit0_usd,
    b.price AS price1_usd, d.day - b.day AS age1_days, b.price / 10 ** decimals1 AS unit1_usd
FROM pool_tokens p
CROSS JOIN (SELECT CAST(unnest(generate_series(min(day), max(day))) AS INTEGER) AS day FROM quotes) d
ASOF LEFT JOIN quotes a ON a.chain_name = p.chain_name AND a.token = lower(token0) AND a.day <= d.day
ASOF LEFT JOIN quotes b ON b.chain_name = p.chain_name AND b.token = lower(token1) AND b.day <= d.day
WHERE a.price IS NOT NULL OR b.price IS NOT NULL
