-- uses: stage_swaps
SELECT DISTINCT *,
    CASE WHEN CAST(sqrt_price_x96 AS DOUBLE) > 0 THEN (CAST(sqrt_price_x96 AS DOUBLE) / 2 ** 96) ** 2 END AS price
FROM stage_swaps
