-- uses: latest_position_state
WITH ranges AS (FROM latest_position_state WHERE is_active AND tick_lower < tick_upper),
stretches AS (
    SELECT *, lead(tick_from) OVER (PARTITION BY chain_name, pool_address ORDER BY tick_from) AS tick_to
    FROM (SELECT DISTINCT chain_name, pool_address, unnest([tick_lower, tick_upper]) AS tick_from FROM ranges))
SELECT s.*, count(position_key) AS n_positions,
    coalesce(CAST(sum(CAST(cumulative_liquidity AS BIGNUM)) AS VARCHAR), '0') AS liquidity
FROM stretches s
LEFT JOIN ranges r ON r.chain_name = s.chain_name AND r.pool_address = s.pool_address
    AND tick_lower <= tick_from AND tick_upper >= tick_to
WHERE tick_to IS NOT NULL
GROUP BY ALL
