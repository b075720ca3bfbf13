-- The 20 hosts with most problems and each one's most frequent problem trigger.
WITH fi AS (
    SELECT triggerid, unnest(list_transform(functions, lambda f: f.itemid)) AS itemid FROM triggers
), ph AS (
    SELECT DISTINCT i.hostid, p.eventid, p.objectid
    FROM problems p JOIN fi ON fi.triggerid = p.objectid JOIN host_items i ON i.itemid = fi.itemid
), per_host AS (
    SELECT hostid, count(*) AS problems FROM ph GROUP BY hostid
), per_trig AS (
    SELECT hostid, objectid, count(*) AS n,
        row_number() OVER (PARTITION BY hostid ORDER BY count(*) DESC, objectid) AS rn
    FROM ph GROUP BY hostid, objectid
), ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY problems DESC, hostid) AS INTEGER) AS rank, hostid, problems
    FROM per_host
)
SELECT r.rank, r.hostid, h.host, r.problems, t.objectid AS top_trigger, t.n AS top_count
FROM ranked r JOIN per_trig t ON t.hostid = r.hostid AND t.rn = 1
LEFT JOIN hosts h ON h.hostid = r.hostid
WHERE r.rank <= 20
