-- Each trigger's state at every UTC midnight from 2025-10-02 to 2026-01-01, from its latest earlier event.
WITH ev AS (
    SELECT DISTINCT eventid, objectid, clock, ns, value FROM trigger_events
    WHERE source = 0 AND object = 0 AND objectid IN (SELECT triggerid FROM triggers)
), cp AS (
    -- UTC midnights 2025-10-02 .. 2026-01-01 as epoch seconds.
    SELECT unnest(range(1759363200, 1767225600 + 1, 86400)) AS t
), cand AS (
    SELECT ev.objectid AS triggerid, cp.t, ev.value, ev.eventid, ev.clock,
        row_number() OVER (PARTITION BY ev.objectid, cp.t ORDER BY ev.clock DESC, ev.ns DESC, ev.eventid DESC) AS rn
    FROM ev JOIN cp ON ev.clock < cp.t
)
SELECT triggerid, to_timestamp(t) AS "at", value, eventid, clock AS since FROM cand WHERE rn = 1
