-- Trigger-days with at least ten state changes.
WITH ev AS (
    SELECT DISTINCT eventid, objectid, clock, ns, value
    FROM trigger_events WHERE source = 0 AND object = 0
), chg AS (
    SELECT *, CASE WHEN lag(value) OVER (PARTITION BY objectid ORDER BY clock, ns, eventid) IS DISTINCT FROM value
                   THEN 1 ELSE 0 END AS change
    FROM ev
)
SELECT objectid, CAST(to_timestamp(clock) AT TIME ZONE 'UTC' AS DATE) AS day,
    sum(change)::BIGINT AS changes, count(*) AS events, count(*) FILTER (WHERE value = 1) AS problems
FROM chg GROUP BY ALL HAVING sum(change) >= 10
