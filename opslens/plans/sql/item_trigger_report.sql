-- Every trigger with each of its items, plus items no trigger uses, per owner host.
WITH fi AS (SELECT DISTINCT triggerid, unnest(list_transform(functions, lambda f: f.itemid)) AS itemid FROM triggers),
t AS (SELECT triggerid, description,
        CASE priority WHEN 0 THEN 'Not classified' WHEN 1 THEN 'Information' WHEN 2 THEN 'Warning' WHEN 3 THEN 'Average'
                      WHEN 4 THEN 'High' WHEN 5 THEN 'Disaster' END AS priority,
        CASE status WHEN 0 THEN 'Enable' WHEN 1 THEN 'Disabled' END AS status,
        expression, recovery_expression, comments FROM triggers)
SELECT i.hostid, i.itemid, i.type, i.name, i.key_, i.delay, i.status AS istatus, i.description AS idescription,
    i.master_itemid, t.triggerid, t.description, t.priority, t.status, t.expression, t.recovery_expression, t.comments
FROM host_items i JOIN fi ON fi.itemid = i.itemid JOIN t ON t.triggerid = fi.triggerid
UNION ALL
SELECT i.hostid, i.itemid, i.type, i.name, i.key_, i.delay, i.status, i.description, i.master_itemid,
    NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM host_items i WHERE i.itemid NOT IN (SELECT itemid FROM fi WHERE itemid IS NOT NULL)
