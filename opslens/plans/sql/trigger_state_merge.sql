-- Each trigger's value and lastchange after applying its newest event, with a changed flag.
WITH ev AS (
    SELECT objectid, clock, value,
        row_number() OVER (PARTITION BY objectid ORDER BY clock DESC, ns DESC, eventid DESC) AS rn
    FROM trigger_events WHERE source = 0 AND object = 0
), newest AS (SELECT * FROM ev WHERE rn = 1)
SELECT t.triggerid,
    CASE WHEN n.clock > t.lastchange THEN n.value ELSE t.value END AS value,
    CASE WHEN n.clock > t.lastchange THEN n.clock ELSE t.lastchange END AS lastchange,
    coalesce(n.clock > t.lastchange, false) AS changed
FROM triggers t LEFT JOIN newest n ON n.objectid = t.triggerid
