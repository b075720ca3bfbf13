-- Bursts of valid alert envelopes per receiver separated by gaps of 10 minutes or more.
WITH e AS (
    SELECT received_at, body::JSON AS j FROM landed_messages WHERE starts_with(path, '/api/') AND json_valid(body)
), r AS (
    SELECT j ->> 'receiver' AS receiver, received_at,
        coalesce(json_array_length(j -> 'alerts'), 0) AS n_alerts,
        len(list_filter(CAST(coalesce(j -> 'alerts', '[]') AS JSON[]), lambda a: a ->> 'status' = 'firing')) AS n_firing
    FROM e
), g AS (
    SELECT *, CASE WHEN lag(received_at) OVER w IS NULL OR received_at - lag(received_at) OVER w >= INTERVAL 10 MINUTE
                   THEN 1 ELSE 0 END AS starts
    FROM r WINDOW w AS (PARTITION BY receiver ORDER BY received_at)
), s AS (SELECT *, sum(starts) OVER (PARTITION BY receiver ORDER BY received_at ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT receiver, min(received_at) AS session_start, max(received_at) + INTERVAL 10 MINUTE AS session_end,
    count(*) AS envelopes, CAST(sum(n_alerts) AS BIGINT) AS alerts, CAST(sum(n_firing) AS BIGINT) AS firing_alerts
FROM s GROUP BY receiver, sid
