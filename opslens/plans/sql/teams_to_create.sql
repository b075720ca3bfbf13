-- Per organization, directory groups mapped in its ldap.toml that have no dashboard team yet.
WITH lines AS (
    SELECT CAST(regexp_extract(path, 'org-(\d+)/', 1) AS BIGINT) AS org_id, unnest(string_split_regex(content, '\r?\n')) AS line
    FROM landed_files WHERE regexp_matches(path, '^/etc/dashboards/org-\d+/ldap\.toml$')
), names AS (
    SELECT org_id, regexp_extract(line, '(?i)cn=([^,"]*)', 1) AS team_name FROM lines
    WHERE regexp_matches(line, '(?i)^group_dn') AND NOT contains(line, '*')
), teams AS (
    SELECT t.orgId AS org_id, lower(t.name) AS lname
    FROM (SELECT unnest(from_json(content::JSON -> 'teams', '[{"orgId": "BIGINT", "name": "VARCHAR"}]')) AS t
          FROM landed_files WHERE ends_with(path, 'teams-search.json'))
)
SELECT org_id, min(team_name) AS team_name FROM names
WHERE team_name <> '' AND NOT EXISTS (SELECT 1 FROM teams WHERE teams.org_id = names.org_id AND teams.lname = lower(names.team_name))
GROUP BY org_id, lower(team_name)
