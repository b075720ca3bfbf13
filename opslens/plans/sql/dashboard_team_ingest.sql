-- One row per team of archived team-search responses.
SELECT file_id, t.id AS team_id, t.orgId AS org_id, t.name AS name, t.email AS email, CAST(t.memberCount AS INTEGER) AS member_count
FROM (SELECT file_id, unnest(from_json(content::JSON -> 'teams',
        '[{"id": "BIGINT", "orgId": "BIGINT", "name": "VARCHAR", "email": "VARCHAR", "memberCount": "INTEGER"}]')) AS t
      FROM landed_files WHERE ends_with(path, 'teams-search.json'))
