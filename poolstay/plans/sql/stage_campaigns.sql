SELECT *,
    TRY_CAST(
        sign(CAST(end_timestamp AS HUGEINT) - start_timestamp)
            * ((abs(CAST(end_timestamp AS HUGEINT) - start_timestamp) + 43200) // 86400) AS INTEGER
    ) AS campaign_duration_days
FROM (
    SELECT campaign_id, opportunity_id,
        TRY_CAST(regexp_extract(COLUMNS('_timestamp'), '^(-?[0-9]+|0x[0-9a-fA-F]+)$') AS BIGINT),
        CAST(CAST(nullif(regexp_extract(amount, '^-?[0-9]{1,78}$'), '') AS BIGNUM) AS VARCHAR) AS total_reward_amount,
        symbol_reward_token,
        TRY_CAST(regexp_extract(decimals_reward_token, '^(-?[0-9]+|0x[0-9a-fA-F]+)$') AS INTEGER)
            AS decimals_reward_token,
        TRY_CAST(regexp_extract(daily_rewards_value, '^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DECIMAL(20, 6))
            AS daily_rewards_usd,
        daily_rewards_token_symbol
    FROM raw_campaigns
    WHERE campaign_id IS NOT NULL)
