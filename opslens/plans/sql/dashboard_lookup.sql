WITH asked AS (
  SELECT request_id, lookup.entity AS entity, lookup.id AS id, lookup.term AS term
  FROM admin_requests WHERE lookup IS NOT NULL
), held AS (
  SELECT user_id, login, 'organization' AS kind, o.org_id AS target_id, o.name AS target, o.role AS role
  FROM (SELECT user_id, login, unnest(orgs) AS o FROM dashboard_users)
  UNION
  SELECT user_id, login, 'team', t.team_id, t.name, NULL
  FROM (SELECT user_id, login, unnest(teams) AS t FROM dashboard_users)
)
SELECT DISTINCT a.request_id, u.user_id, u.login, h.kind, h.target_id, h.target, h.role
FROM asked a JOIN dashboard_users u
  ON (a.id IS NOT NULL AND u.user_id = a.id) OR (a.id IS NULL AND (u.login = a.term OR u.email = a.term))
LEFT JOIN held h ON h.user_id = u.user_id
WHERE a.entity = 'user'
UNION
SELECT a.request_id, h.user_id, h.login, h.kind, h.target_id, h.target, h.role
FROM asked a JOIN held h ON h.kind = a.entity AND CASE a.entity
  WHEN 'team' THEN CASE WHEN a.id IS NULL THEN h.target = a.term ELSE h.target_id = a.id END
  ELSE CASE WHEN a.term IS NULL THEN h.target_id = a.id ELSE h.target = a.term END END
