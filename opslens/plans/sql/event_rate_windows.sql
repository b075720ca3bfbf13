-- Hourly problem and recovery counts per severity, each trigger event counted once.
WITH e AS (SELECT DISTINCT eventid, objectid, clock, value, severity FROM trigger_events WHERE source = 0 AND object = 0)
SELECT to_timestamp(clock - clock % 3600) AS window_start, severity,
    count(*) FILTER (WHERE value = 1) AS problems, count(*) FILTER (WHERE value = 0) AS recoveries,
    count(DISTINCT objectid) AS triggers
FROM e GROUP BY ALL
