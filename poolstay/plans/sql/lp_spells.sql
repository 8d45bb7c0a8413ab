-- uses: position_balances
WITH held AS (FROM position_balances WHERE balance > 0 AND owner IS NOT NULL),
starts AS (
    SELECT DISTINCT chain_name, pool_address, owner, since FROM held a
    WHERE NOT EXISTS (
        FROM held b
        WHERE (b.chain_name, b.pool_address, b.owner) = (a.chain_name, a.pool_address, a.owner)
            AND b.since < a.since AND b.until >= a.since)),
ends AS (
    SELECT chain_name, pool_address, owner, until FROM held a
    WHERE NOT EXISTS (
        FROM held b
        WHERE (b.chain_name, b.pool_address, b.owner) = (a.chain_name, a.pool_address, a.owner)
            AND b.since <= a.until AND b.until > a.until))
SELECT chain_name, pool_address, owner, row_number() OVER stays AS spell_no, since AS start_timestamp,
    nullif(min(until), 9223372036854775807) AS end_timestamp, since - lag(min(until)) OVER stays AS gap_seconds
FROM starts
JOIN ends USING (chain_name, pool_address, owner)
WHERE until > since
GROUP BY chain_name, pool_address, owner, since
WINDOW stays AS (PARTITION BY chain_name, pool_address, owner ORDER BY since)
