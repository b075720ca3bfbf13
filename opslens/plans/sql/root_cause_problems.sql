-- For every unresolved problem, the number of transitively upstream triggers with an unresolved problem.
WITH RECURSIVE edges AS (
    SELECT DISTINCT triggerid, unnest(dependencies) AS up FROM triggers
), walk(triggerid, up, hops) AS (
    SELECT triggerid, up, 1 FROM edges WHERE up <> triggerid
    UNION
    SELECT w.triggerid, e.up, w.hops + 1 FROM walk w JOIN edges e ON e.triggerid = w.up
    WHERE e.up <> w.triggerid AND w.hops < 1000
), closure AS (SELECT DISTINCT triggerid, up FROM walk),
openp AS (SELECT * FROM problems WHERE r_clock = 0),
cnt AS (SELECT c.triggerid, count(DISTINCT c.up) AS n FROM closure c WHERE c.up IN (SELECT objectid FROM openp) GROUP BY c.triggerid)
SELECT p.eventid, p.objectid, p.clock, p.severity, coalesce(cnt.n, 0) AS upstream_open, coalesce(cnt.n, 0) = 0 AS is_root
FROM openp p LEFT JOIN cnt ON cnt.triggerid = p.objectid
