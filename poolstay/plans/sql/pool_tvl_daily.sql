-- uses: daily_price_candles, position_balances
WITH days AS (
    SELECT chain_name, pool_address,
        min(event_date) + CAST(unnest(range(max(event_date) - min(event_date) + 1)) AS INTEGER) AS event_date
    FROM daily_price_candles
    GROUP BY chain_name, pool_address),
closes AS (
    SELECT days.*, close_price, epoch(days.event_date) + 86399 AS last_second
    FROM days ASOF JOIN daily_price_candles USING (chain_name, pool_address, event_date)),
valued AS (
    SELECT closes.*, CAST(balance AS DOUBLE) AS liquidity, 1.0001 ** (tick_lower / 2) AS a, 1.0001 ** (tick_upper / 2) AS b,
        least(greatest(sqrt(close_price), a), b) AS c
    FROM closes
    LEFT JOIN position_balances p ON p.chain_name = closes.chain_name AND p.pool_address = closes.pool_address
        AND since <= last_second AND last_second < until AND balance > 0
        AND -887272 <= tick_lower AND tick_lower < tick_upper AND tick_upper <= 887272)
SELECT chain_name, pool_address, event_date, close_price, count(liquidity) AS n_open_positions,
    coalesce(sum(liquidity * ((1 / c - 1 / b) * close_price + (c - a))), 0) AS tvl_token1
FROM valued
GROUP BY ALL
