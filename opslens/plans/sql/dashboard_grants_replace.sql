WITH entry AS (
  SELECT request_id, grants.dashboard_id AS dashboard_id, len(grants.access) AS size, unnest(grants.access) AS text
  FROM admin_requests WHERE grants.access IS NOT NULL
), part AS (
  SELECT request_id, lower(trim(split_part(text, ':', 1))) AS kind,
         trim(split_part(split_part(text, ':', 2), ',', 1)) AS principal,
         trim(split_part(text, ',', 2)) AS permission, len(string_split(text, ',')) AS pieces
  FROM entry
), bad AS (
  SELECT request_id FROM part
  WHERE pieces <> 2 OR permission NOT IN ('1', '2', '4') OR kind NOT IN ('user', 'team', 'role')
     OR NOT (CASE WHEN kind = 'role' THEN principal IN ('Viewer', 'Editor')
                  ELSE regexp_full_match(principal, '[0-9]+') END)
     OR kind IS NULL
), valid AS (
  SELECT grants.dashboard_id AS dashboard_id, max(request_id) AS request_id FROM admin_requests
  WHERE grants.access IS NOT NULL AND request_id NOT IN (SELECT request_id FROM bad)
    AND grants.dashboard_id IN (SELECT dashboard_id FROM dashboards)
  GROUP BY 1
)
SELECT dashboard_id, kind, principal, permission::INT AS permission FROM valid JOIN part USING (request_id)
UNION
SELECT dashboard_id, g.kind, g.principal, g.permission
FROM (SELECT dashboard_id, unnest(grants) AS g FROM dashboards)
WHERE g.kind IS NOT NULL AND dashboard_id NOT IN (SELECT dashboard_id FROM valid)
