WITH refs AS (
  SELECT actionid, status, r.kind, r.id
  FROM (SELECT actionid, status, unnest(list_concat(conditions, operations)) AS r FROM actions)
  WHERE r.kind IS NOT NULL AND r.id IS NOT NULL
)
SELECT kind, id, list_sort(list(DISTINCT actionid)) AS actionids,
       count(DISTINCT actionid) FILTER (WHERE status = 0) AS enabled_actions,
       CASE kind
         WHEN 'host' THEN id IN (SELECT hostid FROM hosts)
         WHEN 'hostgroup' THEN id IN (SELECT g.groupid FROM hosts h, unnest(h.groups) AS x(g) WHERE g.groupid IS NOT NULL)
         WHEN 'trigger' THEN id IN (SELECT triggerid FROM triggers)
         WHEN 'user' THEN id IN (SELECT userid FROM access_users)
         WHEN 'usergroup' THEN id IN (SELECT usrgrpid FROM user_groups)
       END AS present
FROM refs GROUP BY kind, id
