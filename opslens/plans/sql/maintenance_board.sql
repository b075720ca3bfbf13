-- Current and upcoming maintenance periods at 2026-01-01 00:00 UTC, Moscow wall times.
WITH p AS (
    SELECT m.maintenanceid, m.name, m.description, tp.timeperiodid, tp.start_date, tp.period,
        tp.start_date + tp.period AS end_date
    FROM (SELECT *, unnest(timeperiods) AS tp FROM maintenances) m
), b AS (
    SELECT *, end_date - 1767225600 AS left_seconds,
        CASE WHEN period // 60 = 0 THEN NULL
             ELSE least(100.0, 100.0 * trunc((end_date - 1767225600) / 60.0) / (period // 60)) END AS pct_left
    FROM p
    WHERE period < 5184000 AND 1767225600 < end_date + 600 AND start_date < 1767225600 + 1209600
)
SELECT maintenanceid, timeperiodid, name, description, period,
    timezone('Europe/Moscow', to_timestamp(start_date)) AS start_local,
    timezone('Europe/Moscow', to_timestamp(end_date)) AS end_local,
    left_seconds, pct_left,
    CASE WHEN pct_left IS NULL THEN NULL WHEN pct_left >= 90 THEN 'dark-red' WHEN pct_left >= 70 THEN 'red'
         WHEN pct_left >= 40 THEN '#EAB839' ELSE 'green' END AS band
FROM b
