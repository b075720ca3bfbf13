-- Each problem event with the first later recovery event of the same trigger.
WITH ev AS (
    SELECT DISTINCT eventid, objectid, clock, ns, value, severity, acknowledged, name
    FROM trigger_events WHERE source = 0 AND object = 0
), probs AS (SELECT * FROM ev WHERE value = 1),
recs AS (SELECT * FROM ev WHERE value = 0)
SELECT p.eventid, p.objectid, p.clock, p.ns,
    r.eventid AS r_eventid, coalesce(r.clock, 0) AS r_clock, coalesce(r.ns, 0) AS r_ns,
    p.severity, p.acknowledged, p.name
FROM probs p
LEFT JOIN LATERAL (
    SELECT eventid, clock, ns FROM recs r
    WHERE r.objectid = p.objectid AND (r.clock, r.ns, r.eventid) > (p.clock, p.ns, p.eventid)
    ORDER BY r.clock, r.ns, r.eventid LIMIT 1
) r ON true
