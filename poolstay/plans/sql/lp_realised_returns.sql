-- uses: lp_positions, position_fee_income, reward_shares
WITH moved AS (
    SELECT chain_name, pool_address, owner,
        sum(if(event_type = 'Mint', coalesce(COLUMNS('amount(.)_raw'), '0'), '0')::BIGNUM) AS 'in\1',
        sum(if(event_type = 'Burn', coalesce(COLUMNS('amount(.)_raw'), '0'), '0')::BIGNUM) AS 'out\1'
    FROM (SELECT DISTINCT * FROM stage_lp_events)
    GROUP BY ALL
)
SELECT l.chain_name, l.pool_address, owner, lp_cohort,
    in0::VARCHAR::DOUBLE * unit0_usd + in1::VARCHAR::DOUBLE * unit1_usd AS deposited_usd,
    (out0 - in0)::VARCHAR::DOUBLE * unit0_usd + (out1 - in1)::VARCHAR::DOUBLE * unit1_usd AS divergence_usd,
    coalesce(fees, 0) AS fees_usd, coalesce(rewards, 0) AS rewards_usd,
    divergence_usd + fees_usd + rewards_usd AS profit_usd,
    profit_usd > 0 AND divergence_usd + fees_usd <= 0 AS needed_rewards
FROM lp_positions l
NATURAL JOIN moved
NATURAL LEFT JOIN (SELECT chain_name, pool_address, owner, sum(fees_usd) AS fees FROM position_fee_income GROUP BY ALL)
NATURAL LEFT JOIN (SELECT chain_name, pool_address, owner, sum(reward_usd) AS rewards FROM reward_shares GROUP BY ALL)
LEFT JOIN pool_prices_usd p ON p.chain_name = l.chain_name AND p.pool_address = l.pool_address
    AND event_date - DATE '1970-01-01' = exit_timestamp // 86400
WHERE status = 1
