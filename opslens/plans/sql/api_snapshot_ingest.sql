-- Archived host lookup responses without an error member, one row per result element.
WITH f AS (
    SELECT file_id, content::JSON AS j FROM landed_files
    WHERE starts_with(path, '/archive/api/host.get/') AND json_valid(content)
), ok AS (SELECT * FROM f WHERE (j -> 'error') IS NULL AND json_type(j -> 'result') = 'ARRAY')
SELECT file_id, CAST(pos AS INTEGER) AS pos, TRY_CAST(h ->> 'hostid' AS BIGINT) AS hostid, h ->> 'host' AS host,
    TRY_CAST(h ->> 'status' AS INTEGER) AS status,
    list_transform(CAST(coalesce(h -> 'groups', '[]') AS JSON[]),
                   lambda g: {'groupid': TRY_CAST(g ->> 'groupid' AS BIGINT), 'name': g ->> 'name'}) AS groups
FROM (SELECT file_id, unnest(range(CAST(json_array_length(j -> 'result') AS BIGINT))) AS pos, j FROM ok) x,
     LATERAL (SELECT x.j -> 'result' -> CAST(x.pos AS INTEGER) AS h)
