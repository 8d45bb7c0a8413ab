-- uses: running_liquidity
SELECT * EXCLUDE (cumulative_liquidity) FROM running_liquidity
