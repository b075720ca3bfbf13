-- Problems that started inside a one-time maintenance period targeting their host or its group.
WITH fi AS (
    SELECT triggerid, unnest(list_transform(functions, lambda f: f.itemid)) AS itemid FROM triggers
), ph AS (
    SELECT DISTINCT p.eventid, p.clock, i.hostid
    FROM problems p JOIN fi ON fi.triggerid = p.objectid JOIN host_items i ON i.itemid = fi.itemid
), hg AS (
    SELECT hostid, unnest(list_transform(groups, lambda g: g.groupid)) AS groupid FROM hosts
), targets AS (
    SELECT maintenanceid, unnest(hostids) AS hostid FROM maintenances
    UNION
    SELECT m.maintenanceid, hg.hostid
    FROM (SELECT maintenanceid, unnest(groupids) AS groupid FROM maintenances) m
    JOIN hg ON hg.groupid = m.groupid
), periods AS (
    SELECT maintenanceid, maintenance_type, tp.start_date AS s, tp.start_date + tp.period AS e
    FROM (SELECT maintenanceid, maintenance_type, unnest(timeperiods) AS tp FROM maintenances)
    WHERE tp.timeperiod_type = 0
)
SELECT ph.eventid, ph.hostid, t.maintenanceid, min(pe.s) AS first_start,
    any_value(pe.maintenance_type) AS maintenance_type
FROM ph JOIN targets t ON t.hostid = ph.hostid
JOIN periods pe ON pe.maintenanceid = t.maintenanceid AND pe.s <= ph.clock AND ph.clock < pe.e
GROUP BY ph.eventid, ph.hostid, t.maintenanceid
