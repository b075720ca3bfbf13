-- Entities found by each lookup request, criteria combined with AND or OR.
WITH crit AS (SELECT DISTINCT request_id, entity, field, term, mode, combine FROM search_requests),
need AS (SELECT request_id, count(*) AS n, any_value(combine) AS combine FROM crit GROUP BY request_id),
real AS (SELECT * FROM hosts WHERE status IN (0, 1)),
grp AS (SELECT DISTINCT g.groupid AS groupid, g.name AS name FROM (SELECT unnest(groups) AS g FROM hosts)),
glabel AS (SELECT groupid, min(name) AS label FROM grp GROUP BY groupid),
ifc AS (SELECT unnest(interfaces) AS i FROM hosts),
f AS (
    SELECT 'host' AS entity, 'host' AS field, hostid AS entity_id, host AS label, host AS value FROM real
    UNION ALL SELECT 'host', 'name', hostid, host, name FROM real
    UNION ALL SELECT 'host', 'hostid', hostid, host, CAST(hostid AS VARCHAR) FROM real
    UNION ALL SELECT 'template', 'host', hostid, host, host FROM hosts WHERE status = 3
    UNION ALL SELECT 'hostgroup', 'name', grp.groupid, glabel.label, grp.name FROM grp JOIN glabel USING (groupid)
    UNION ALL SELECT 'hostgroup', 'groupid', groupid, label, CAST(groupid AS VARCHAR) FROM glabel
    UNION ALL SELECT 'interface', 'ip', i.interfaceid, i.ip, i.ip FROM ifc
    UNION ALL SELECT 'interface', 'dns', i.interfaceid, i.ip, i.dns FROM ifc
    UNION ALL SELECT 'interface', 'port', i.interfaceid, i.ip, i.port FROM ifc
    UNION ALL SELECT 'maintenance', 'name', maintenanceid, name, name FROM maintenances
    UNION ALL SELECT 'maintenance', 'description', maintenanceid, name, description FROM maintenances
    UNION ALL SELECT 'maintenance', 'maintenanceid', maintenanceid, name, CAST(maintenanceid AS VARCHAR) FROM maintenances
),
hits AS (
    SELECT c.request_id, f.entity, f.entity_id, f.label, c.field, c.term, c.mode
    FROM crit c JOIN f ON f.entity = c.entity AND f.field = c.field
    WHERE CASE c.mode
        WHEN 'exact' THEN f.value = c.term
        WHEN 'substring' THEN contains(lower(f.value), lower(c.term))
        WHEN 'prefix' THEN starts_with(lower(f.value), lower(c.term))
        WHEN 'wildcard' THEN lower(f.value) LIKE lower(replace(replace(replace(replace(c.term, '\', '\\'), '%', '\%'), '_', '\_'), '*', '%')) ESCAPE '\'
        ELSE false END
),
per AS (SELECT request_id, entity, entity_id, min(label) AS label, count(DISTINCT (field, term, mode)) AS matched
        FROM hits GROUP BY request_id, entity, entity_id)
SELECT per.request_id, per.entity, per.entity_id, per.label FROM per JOIN need USING (request_id)
WHERE CASE WHEN lower(need.combine) = 'and' THEN per.matched = need.n ELSE per.matched >= 1 END
