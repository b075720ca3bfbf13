-- One row per kept alert of each valid webhook envelope.
WITH e AS (
    SELECT message_id, received_at, regexp_extract(path, '^/api/([^/]+)', 1) AS route, body::JSON AS j
    FROM landed_messages WHERE starts_with(path, '/api/') AND json_valid(body)
), a AS (
    SELECT message_id, received_at, route, j ->> 'receiver' AS receiver, j ->> 'status' AS env_status,
        unnest(range(CAST(json_array_length(j -> 'alerts') AS BIGINT))) AS pos, j FROM e
), x AS (SELECT *, j -> 'alerts' -> CAST(pos AS INTEGER) AS al FROM a)
SELECT message_id, CAST(pos AS INTEGER) AS pos, received_at, route, receiver, al ->> 'status' AS status,
    al -> 'labels' ->> 'alertname' AS name, al -> 'labels' ->> 'instance' AS instance,
    al -> 'labels' ->> 'severity' AS severity, al -> 'annotations' ->> 'summary' AS summary,
    al -> 'annotations' ->> 'description' AS description,
    CASE WHEN starts_with(al ->> 'startsAt', '0001-01-01') THEN NULL ELSE CAST(al ->> 'startsAt' AS TIMESTAMPTZ) END AS starts_at,
    CASE WHEN starts_with(al ->> 'endsAt', '0001-01-01') THEN NULL ELSE CAST(al ->> 'endsAt' AS TIMESTAMPTZ) END AS ends_at
FROM x
WHERE (env_status = 'firing' AND al ->> 'status' IN ('firing', 'resolved'))
   OR (env_status = 'resolved' AND al ->> 'status' = 'resolved')
