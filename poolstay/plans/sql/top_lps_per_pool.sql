-- uses: latest_position_state
SELECT chain_name, pool_address, CAST(row_number() OVER ranking AS INTEGER) AS lp_rank, owner,
    CAST(total AS VARCHAR) AS liquidity,
    CAST(total AS DOUBLE) / sum(CAST(total AS DOUBLE)) OVER pool AS liquidity_share,
    sum(CAST(total AS DOUBLE)) OVER ranking / sum(CAST(total AS DOUBLE)) OVER pool AS cumulative_share
FROM (
    SELECT chain_name, pool_address, owner, sum(CAST(cumulative_liquidity AS BIGNUM)) AS total
    FROM latest_position_state
    WHERE is_active AND owner IS NOT NULL
    GROUP BY ALL)
WINDOW pool AS (PARTITION BY chain_name, pool_address), ranking AS (pool ORDER BY total DESC, owner)
QUALIFY lp_rank <= 10
