-- Per group and interface type: monitored hosts, those with an unavailable interface, and the share.
WITH h AS (SELECT * FROM hosts WHERE status = 0),
hg AS (SELECT DISTINCT hostid, g.groupid, g.name FROM (SELECT hostid, unnest(groups) AS g FROM h)),
hi AS (SELECT hostid, i.type, max(CASE WHEN i.available = 2 THEN 1 ELSE 0 END) AS bad
       FROM (SELECT hostid, unnest(interfaces) AS i FROM h) GROUP BY hostid, i.type),
names AS (SELECT groupid, min(name) AS name FROM hg GROUP BY groupid)
SELECT x.groupid, names.name, x.type, x.hosts, x.unavailable, x.unavailable / x.hosts AS share
FROM (SELECT g.groupid, hi.type, count(DISTINCT hi.hostid) AS hosts, CAST(sum(hi.bad) AS BIGINT) AS unavailable
      FROM hi JOIN (SELECT DISTINCT hostid, groupid FROM hg) g ON g.hostid = hi.hostid GROUP BY g.groupid, hi.type) x
JOIN names ON names.groupid = x.groupid
