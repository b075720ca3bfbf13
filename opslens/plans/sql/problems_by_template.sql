-- Problems per originating template: hosts of the parent trigger each problem's trigger inherits from.
WITH fi AS (SELECT DISTINCT triggerid, unnest(list_transform(functions, lambda f: f.itemid)) AS itemid FROM triggers),
th AS (SELECT DISTINCT fi.triggerid, i.hostid FROM fi JOIN host_items i ON i.itemid = fi.itemid),
x AS (
    SELECT o.hostid AS template_hostid, p.eventid, p.objectid, h.hostid
    FROM problems p JOIN triggers t ON t.triggerid = p.objectid AND t.templateid IS NOT NULL
    JOIN th o ON o.triggerid = t.templateid
    LEFT JOIN th h ON h.triggerid = p.objectid
)
SELECT template_hostid, (SELECT min(host) FROM hosts WHERE hosts.hostid = x.template_hostid) AS template,
    count(DISTINCT eventid) AS problems, count(DISTINCT objectid) AS triggers, count(DISTINCT hostid) AS hosts
FROM x GROUP BY template_hostid
