-- Every upstream trigger reachable through dependencies, with the shortest hop count.
WITH RECURSIVE edges AS (
    SELECT DISTINCT triggerid, unnest(dependencies) AS up FROM triggers
), walk(triggerid, upstream_id, hops) AS (
    SELECT triggerid, up, 1 FROM edges WHERE up <> triggerid
    UNION
    SELECT w.triggerid, e.up, w.hops + 1
    FROM walk w JOIN edges e ON e.triggerid = w.upstream_id
    WHERE e.up <> w.triggerid AND w.hops < 1000
)
SELECT triggerid, upstream_id, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY ALL
