-- The maintenance board with the calendar-interval minute formula (43,200 a month, 1,140 a day).
WITH p AS (
    SELECT m.maintenanceid, m.name, m.description, tp.timeperiodid, tp.start_date, tp.period,
        tp.start_date + tp.period AS end_date
    FROM (SELECT *, unnest(timeperiods) AS tp FROM maintenances) m
), w AS (
    SELECT *, timezone('Europe/Moscow', to_timestamp(start_date)) AS start_local,
        timezone('Europe/Moscow', to_timestamp(end_date)) AS end_local,
        timezone('Europe/Moscow', to_timestamp(1767225600)) AS now_local
    FROM p WHERE period < 5184000 AND 1767225600 < end_date + 600
), a AS (
    SELECT *, age(end_local, now_local) AS to_end, age(start_local, now_local) AS to_start FROM w
), b AS (
    SELECT *, end_date - 1767225600 AS left_seconds,
        43200 * date_part('month', to_end) + 1140 * date_part('day', to_end)
            + 60 * date_part('hour', to_end) + date_part('minute', to_end) AS minutes_left
    FROM a WHERE date_part('day', to_start) < 14 AND date_part('month', to_start) < 1
), c AS (
    SELECT *, CASE WHEN period // 60 = 0 THEN NULL
                   ELSE least(100.0, 100.0 * minutes_left / (period // 60)) END AS pct_left FROM b
)
SELECT maintenanceid, timeperiodid, name, description, period, start_local, end_local, left_seconds, pct_left,
    CASE WHEN pct_left IS NULL THEN NULL WHEN pct_left >= 90 THEN 'dark-red' WHEN pct_left >= 70 THEN 'red'
         WHEN pct_left >= 40 THEN '#EAB839' ELSE 'green' END AS band
FROM c
