-- User macros in trigger expressions that neither the host nor a linked template defines.
WITH used AS (
    SELECT DISTINCT triggerid, unnest(list_distinct(
        regexp_extract_all(coalesce(expression, ''), '\{\$([^}:]+)(?::[^}]*)?\}', 1) ||
        regexp_extract_all(coalesce(recovery_expression, ''), '\{\$([^}:]+)(?::[^}]*)?\}', 1))) AS m FROM triggers
), fi AS (SELECT DISTINCT triggerid, unnest(list_transform(functions, lambda f: f.itemid)) AS itemid FROM triggers),
th AS (SELECT DISTINCT fi.triggerid, i.hostid FROM fi JOIN host_items i ON i.itemid = fi.itemid),
own AS (SELECT hostid, regexp_extract(unnest(list_transform(macros, lambda x: x.macro)), '^\{\$([^}:]+)', 1) AS m FROM hosts),
link AS (SELECT hostid, unnest(list_transform(parent_templates, lambda t: t.templateid)) AS tid FROM hosts),
defined AS (SELECT hostid, m FROM own UNION SELECT link.hostid, own.m FROM link JOIN own ON own.hostid = link.tid)
SELECT DISTINCT u.triggerid, th.hostid, '{$' || u.m || '}' AS macro
FROM used u JOIN th ON th.triggerid = u.triggerid
WHERE NOT EXISTS (SELECT 1 FROM defined d WHERE d.hostid = th.hostid AND d.m = u.m)
