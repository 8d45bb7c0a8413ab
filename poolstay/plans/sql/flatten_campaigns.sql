-- Bare numbers are quoted first, because DuckDB would rewrite them.
SELECT response_id, CAST(pos AS INTEGER) AS pos, item ->> '$.id' AS campaign_id, opportunity_id,
    item ->> '$.startTimestamp' AS start_timestamp, item ->> '$.endTimestamp' AS end_timestamp,
    item ->> '$.amount' AS amount,
    item ->> '$.params.symbolRewardToken' AS symbol_reward_token,
    item ->> '$.params.decimalsRewardToken' AS decimals_reward_token,
    item ->> '$.dailyRewardsBreakdown[0].value' AS daily_rewards_value,
    item ->> '$.dailyRewardsBreakdown[0].token.symbol' AS daily_rewards_token_symbol
FROM (
    SELECT *, unnest(items) AS item, unnest(range(len(items))) AS pos
    FROM (
        SELECT *, CASE WHEN json_valid(body)
            THEN json_extract(regexp_replace(body, '([^\\]"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '\1"\2"', 'g'), '$[*]')
        END AS items
        FROM campaign_payloads)
    WHERE list_bool_and([json_type(entry) = 'OBJECT' FOR entry IN items]))
