WITH RECURSIVE pairs AS (SELECT DISTINCT lower(sender) AS sender, lower(owner) AS owner FROM lp_mint_events),
routers AS (SELECT sender FROM pairs WHERE sender != owner GROUP BY ALL HAVING count(*) > 10),
links AS (
    SELECT unnest([sender, owner]) AS here, unnest([owner, sender]) AS there
    FROM pairs
    WHERE sender != owner AND sender NOT IN (FROM routers) AND owner NOT IN (FROM routers)),
reach (wallet, here) AS (
    SELECT wallet, wallet FROM (SELECT unnest([sender, owner]) AS wallet FROM pairs) WHERE wallet IS NOT NULL
    UNION SELECT wallet, there FROM reach JOIN links USING (here))
SELECT wallet, min(here) AS cluster_id, count(*) AS cluster_size, wallet IN (FROM routers) AS is_router
FROM reach
GROUP BY wallet
