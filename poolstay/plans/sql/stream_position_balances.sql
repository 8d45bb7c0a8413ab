-- uses: decoded_logs
SELECT chain_name, pool_address, lower(owner) AS owner, tick_lower, tick_upper,
    count(*) FILTER (event_name = 'Mint') AS n_mints, count(*) FILTER (event_name = 'Burn') AS n_burns,
    CAST(sum(CAST(if(event_name = 'Burn', '-', '') || amount AS BIGNUM)) AS VARCHAR) AS net_liquidity,
    max(CAST(block_number AS BIGINT)) AS last_block
FROM decoded_logs
WHERE event_name = 'Mint' OR (event_name = 'Burn' AND amount != '0')
GROUP BY ALL
