-- Open unacknowledged problems on monitored hosts in groups under 'MSK/', minus dependency-suppressed ones.
WITH openp AS (
    SELECT * FROM problems WHERE r_clock = 0
), cand AS (
    SELECT * FROM openp p WHERE acknowledged = 0 AND NOT EXISTS (
        SELECT 1 FROM (SELECT triggerid, unnest(dependencies) AS up FROM triggers) d
        WHERE d.triggerid = p.objectid AND d.up IN (SELECT objectid FROM openp))
), fi AS (
    SELECT triggerid, unnest(list_transform(functions, lambda f: f.itemid)) AS itemid
    FROM triggers WHERE value = 1 AND status = 0
), scoped AS (
    SELECT * FROM hosts
    WHERE status = 0 AND len(list_filter(groups, lambda g: starts_with(g.name, 'MSK/'))) > 0
)
SELECT DISTINCT h.host, c.eventid, h.maintenance_status = 1 AS in_maintenance, c.severity,
    c.name AS problem, to_timestamp(c.clock) AS started,
    CAST(floor((1767225600 - c.clock) / 60) * 60 AS BIGINT) AS age_seconds
FROM cand c
JOIN fi ON fi.triggerid = c.objectid
JOIN host_items i ON i.itemid = fi.itemid AND i.status = 0
JOIN scoped h ON h.hostid = i.hostid
