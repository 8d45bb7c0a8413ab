-- uses: lp_spells
SELECT entry_month, CAST(later AS INTEGER) AS months_since, count(*) FILTER (spell_no = 1) AS n_lps,
    count(*) FILTER (start_timestamp <= month_end AND (end_timestamp <= month_end) IS NOT TRUE) AS n_present,
    n_present / n_lps AS present_rate
FROM (
    SELECT *, epoch(entry_month + to_months(CAST(later AS INTEGER) + 1)) - 1 AS month_end
    FROM (
        SELECT *, unnest(range(1 + date_diff(
            'month', entry_month, (SELECT make_timestamp(max(block_timestamp) * 1000000) FROM stage_lp_events)))) AS later
        FROM (
            SELECT *, CAST(date_trunc('month', make_timestamp(
                min(start_timestamp) OVER (PARTITION BY chain_name, pool_address, owner) * 1000000)) AS DATE) AS entry_month
            FROM lp_spells)))
GROUP BY entry_month, later
