-- The event log with copies removed and invalid codes left out, plus the UTC date of each event.
SELECT DISTINCT eventid, source, object, objectid, clock, ns, value, acknowledged, name, severity,
    CAST(to_timestamp(clock) AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM trigger_events
WHERE value IN (0, 1) AND acknowledged IN (0, 1) AND severity BETWEEN 0 AND 5 AND source IN (0, 1, 2, 3)
