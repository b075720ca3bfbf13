-- Items on hosts of the host groups each group lookup request finds, with item flags.
WITH crit AS (SELECT DISTINCT request_id, field, term, mode, combine FROM search_requests WHERE entity = 'hostgroup'),
need AS (SELECT request_id, count(*) AS n, any_value(combine) AS combine FROM crit GROUP BY request_id),
grp AS (SELECT DISTINCT g.groupid AS groupid, g.name AS name FROM (SELECT unnest(groups) AS g FROM hosts)),
f AS (SELECT 'name' AS field, groupid, name AS value FROM grp
      UNION ALL SELECT DISTINCT 'groupid', groupid, CAST(groupid AS VARCHAR) FROM grp),
hits AS (
    SELECT c.request_id, f.groupid, count(DISTINCT (c.field, c.term, c.mode)) AS matched
    FROM crit c JOIN f ON f.field = c.field
    WHERE CASE c.mode
        WHEN 'exact' THEN f.value = c.term
        WHEN 'substring' THEN contains(lower(f.value), lower(c.term))
        WHEN 'prefix' THEN starts_with(lower(f.value), lower(c.term))
        WHEN 'wildcard' THEN lower(f.value) LIKE lower(replace(replace(replace(replace(c.term, '\', '\\'), '%', '\%'), '_', '\_'), '*', '%')) ESCAPE '\'
        ELSE false END
    GROUP BY c.request_id, f.groupid
),
found AS (SELECT h.request_id, h.groupid FROM hits h JOIN need USING (request_id)
          WHERE CASE WHEN lower(need.combine) = 'and' THEN h.matched = need.n ELSE h.matched >= 1 END),
real AS (SELECT * FROM hosts WHERE status IN (0, 1)),
hg AS (SELECT DISTINCT hostid, unnest(list_transform(groups, lambda g: g.groupid)) AS groupid FROM real),
rh AS (SELECT DISTINCT found.request_id, hg.hostid FROM found JOIN hg USING (groupid)),
used AS (SELECT DISTINCT unnest(list_transform(functions, lambda f: f.itemid)) AS itemid FROM triggers)
SELECT rh.request_id, i.itemid, i.hostid, i.name, i.key_, i.flags = 2 AS is_prototype,
    i.templateid IS NOT NULL AS inherited, i.status = 0 AND h.status = 0 AS monitored,
    i.itemid IN (SELECT itemid FROM used WHERE itemid IS NOT NULL) AS with_triggers
FROM rh JOIN host_items i ON i.hostid = rh.hostid JOIN real h ON h.hostid = i.hostid
