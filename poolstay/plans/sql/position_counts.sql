-- uses: latest_position_state
SELECT chain_name, pool_address, owner, count(*) AS total_positions, count(*) FILTER (is_active) AS active_positions
FROM latest_position_state
GROUP BY ALL
