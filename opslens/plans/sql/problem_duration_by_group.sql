-- Per host group and severity: open and resolved problems with mean and longest resolution time.
WITH fi AS (
    SELECT triggerid, unnest(list_transform(functions, lambda f: f.itemid)) AS itemid FROM triggers
), hg AS (
    SELECT hostid, unnest(list_transform(groups, lambda g: g.groupid)) AS groupid FROM hosts
), pg AS (
    SELECT DISTINCT p.eventid, hg.groupid, p.severity, p.clock, p.r_clock
    FROM problems p JOIN fi ON fi.triggerid = p.objectid
    JOIN host_items i ON i.itemid = fi.itemid JOIN hg ON hg.hostid = i.hostid
)
SELECT groupid, severity,
    count(*) FILTER (WHERE r_clock = 0) AS open,
    count(*) FILTER (WHERE r_clock > 0) AS resolved,
    avg(r_clock - clock) FILTER (WHERE r_clock > 0) AS mean_seconds,
    max(r_clock - clock) FILTER (WHERE r_clock > 0) AS max_seconds
FROM pg GROUP BY groupid, severity
