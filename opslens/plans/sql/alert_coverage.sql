WITH open_problem AS (SELECT eventid, objectid, severity FROM problems WHERE r_clock = 0),
used AS (
  SELECT DISTINCT t.triggerid, i.hostid
  FROM (SELECT triggerid, unnest(functions).itemid AS itemid FROM triggers) t JOIN host_items i USING (itemid)
), fact AS (
  SELECT DISTINCT objectid, 'trigger' AS kind, objectid AS id FROM open_problem
  UNION SELECT triggerid, 'host', hostid FROM used
  UNION SELECT u.triggerid, 'hostgroup', h.groupid
        FROM used u JOIN (SELECT hostid, unnest(groups).groupid AS groupid FROM hosts) h USING (hostid)
), enabled AS (SELECT * FROM actions WHERE status = 0),
condition AS (
  SELECT DISTINCT actionid, c.kind, c.id FROM (SELECT actionid, unnest(conditions) AS c FROM enabled)
  WHERE c.kind IS NOT NULL
), fits AS (
  SELECT o.objectid, e.actionid FROM (SELECT DISTINCT objectid FROM open_problem) o, enabled e
  WHERE NOT EXISTS (
    SELECT 1 FROM condition k WHERE k.actionid = e.actionid AND k.kind NOT IN (
      SELECT c.kind FROM condition c JOIN fact f ON f.kind = c.kind AND f.id = c.id
      WHERE c.actionid = e.actionid AND f.objectid = o.objectid))
), operation AS (SELECT actionid, o.kind, o.id FROM (SELECT actionid, unnest(operations) AS o FROM enabled)),
target AS (
  SELECT actionid, id AS userid FROM operation WHERE kind = 'user' AND id IS NOT NULL
  UNION SELECT o.actionid, m.userid FROM operation o
        JOIN (SELECT usrgrpid, unnest(users).userid AS userid FROM user_groups) m ON m.usrgrpid = o.id
        WHERE o.kind = 'usergroup' AND m.userid IS NOT NULL
), medium AS (
  SELECT userid, m.mediatypeid FROM (SELECT userid, unnest(medias) AS m FROM access_users) WHERE m.active = 0
), aimed AS (
  SELECT t.*, EXISTS (
    SELECT 1 FROM medium m WHERE m.userid = t.userid AND (
      NOT EXISTS (SELECT 1 FROM operation o WHERE o.actionid = t.actionid AND o.kind = 'mediatype')
      OR EXISTS (SELECT 1 FROM operation o
                 WHERE o.actionid = t.actionid AND o.kind = 'mediatype' AND o.id = m.mediatypeid))) AS hit
  FROM target t
), counted AS (
  SELECT f.objectid, count(DISTINCT f.actionid) AS actions, count(DISTINCT a.userid) AS targets,
         count(DISTINCT a.userid) FILTER (WHERE a.hit) AS reached
  FROM fits f LEFT JOIN aimed a USING (actionid) GROUP BY f.objectid
)
SELECT p.eventid, p.objectid, p.severity, coalesce(c.actions, 0) AS actions, coalesce(c.targets, 0) AS targets,
       coalesce(c.reached, 0) AS reached, coalesce(c.reached, 0) = 0 AS silent
FROM open_problem p LEFT JOIN counted c USING (objectid)
