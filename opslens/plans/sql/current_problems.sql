-- Hosts whose trigger's newest event is an unacknowledged problem (board time 2026-01-01 UTC, Moscow wall time).
WITH ev AS (
    SELECT DISTINCT * FROM trigger_events WHERE source = 0 AND object = 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY objectid ORDER BY clock DESC, ns DESC, eventid DESC) AS rn
    FROM ev
), latest AS (
    SELECT * FROM ranked WHERE rn = 1 AND value = 1 AND acknowledged = 0
), fi AS (
    SELECT triggerid, unnest(list_transform(functions, lambda f: f.itemid)) AS itemid
    FROM triggers WHERE value = 1
), th AS (
    SELECT DISTINCT h.host, fi.triggerid
    FROM fi JOIN host_items i ON i.itemid = fi.itemid JOIN hosts h ON h.hostid = i.hostid
    WHERE h.host IN (SELECT host FROM hosts WHERE status = 0)
)
SELECT DISTINCT th.host, l.eventid, th.triggerid,
    CASE l.severity WHEN 0 THEN 'NotClassified' WHEN 1 THEN 'Information' WHEN 2 THEN 'Warning'
                    WHEN 3 THEN 'Average' WHEN 4 THEN 'High' WHEN 5 THEN 'Disaster' END AS severity_label,
    l.name AS problem,
    timezone('Europe/Moscow', to_timestamp(l.clock)) AS started,
    CAST(floor((1767225600 - l.clock) / 60) * 60 AS BIGINT) AS age_seconds
FROM latest l JOIN th ON th.triggerid = l.objectid
