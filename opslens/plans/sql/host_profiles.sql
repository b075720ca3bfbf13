-- One profile per monitored or unmonitored host with groups, OS, tags, main agent IP, macros, templates and counts.
WITH h AS (SELECT * FROM hosts WHERE status IN (0, 1)),
fi AS (SELECT DISTINCT triggerid, unnest(list_transform(functions, lambda f: f.itemid)) AS itemid FROM triggers),
th AS (SELECT DISTINCT fi.triggerid, i.hostid FROM fi JOIN host_items i ON i.itemid = fi.itemid),
ic AS (SELECT hostid, count(*) AS n FROM host_items GROUP BY hostid),
tc AS (SELECT hostid, count(*) AS n FROM th GROUP BY hostid)
SELECT h.hostid, h.host,
    list_sort(list_distinct(list_transform(h.groups, lambda g: g.name))) AS groups,
    h.inventory.os AS os,
    list_sort(list_distinct(list_transform(h.tags, lambda t: t.tag || '=' || t.value))) AS tags,
    (SELECT x.ip FROM (SELECT unnest(h.interfaces) AS x) WHERE x.type = 1 AND x.main = 1
     ORDER BY x.interfaceid DESC LIMIT 1) AS main_ip,
    CAST(len(h.interfaces) AS INTEGER) AS interfaces,
    list_sort(list_distinct(list_transform(h.macros, lambda m: m.macro))) AS macros,
    list_sort(list_distinct(list_transform(h.parent_templates, lambda t: t.name))) AS templates,
    coalesce(ic.n, 0) AS items, coalesce(tc.n, 0) AS triggers
FROM h LEFT JOIN ic ON ic.hostid = h.hostid LEFT JOIN tc ON tc.hostid = h.hostid
