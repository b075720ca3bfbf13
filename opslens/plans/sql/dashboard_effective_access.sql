WITH member AS (
  SELECT DISTINCT u.user_id, o.org_id, o.role
  FROM dashboard_users u, unnest(u.orgs) AS x(o)
), in_team AS (
  SELECT DISTINCT u.user_id, t.team_id FROM dashboard_users u, unnest(u.teams) AS x(t)
), board AS (
  SELECT dashboard_id, org_id, folder_id, grants FROM dashboards WHERE NOT is_folder
), given AS (
  SELECT dashboard_id, org_id, g.kind, g.principal, g.permission FROM board b, unnest(b.grants) AS x(g)
  UNION
  SELECT b.dashboard_id, b.org_id, g.kind, g.principal, g.permission
  FROM board b JOIN dashboards f ON f.dashboard_id = b.folder_id, unnest(f.grants) AS x(g)
), held AS (
  SELECT m.user_id, g.dashboard_id, g.kind AS source, g.permission
  FROM given g JOIN member m USING (org_id)
  WHERE (g.kind = 'user' AND g.principal = m.user_id::VARCHAR)
     OR (g.kind = 'role' AND g.principal = m.role)
     OR (g.kind = 'team' AND EXISTS (
           SELECT 1 FROM in_team t WHERE t.user_id = m.user_id AND t.team_id::VARCHAR = g.principal))
  UNION
  SELECT m.user_id, b.dashboard_id, 'admin', 4 FROM board b JOIN member m USING (org_id) WHERE m.role = 'Admin'
), best AS (
  SELECT *, max(permission) OVER (PARTITION BY user_id, dashboard_id) AS top FROM held WHERE permission IS NOT NULL
)
SELECT user_id, dashboard_id, top AS permission, list_sort(list(DISTINCT source)) AS sources
FROM best WHERE permission = top GROUP BY ALL
