-- Every day of every month a one-time period's Moscow date range touches.
WITH r AS (
    SELECT tp.timeperiodid AS range_id,
        CAST(timezone('Europe/Moscow', to_timestamp(tp.start_date)) AS DATE) AS b,
        CAST(timezone('Europe/Moscow', to_timestamp(tp.start_date + tp.period - 1)) AS DATE) AS f
    FROM (SELECT unnest(timeperiods) AS tp FROM maintenances) WHERE tp.timeperiod_type = 0
), m AS (
    SELECT range_id, b, f, CAST(unnest(generate_series(date_trunc('month', b), date_trunc('month', f), INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM r WHERE b <= f
), d AS (
    SELECT range_id, b, f, month_start,
        CAST(unnest(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY)) AS DATE) AS day
    FROM m
)
SELECT range_id, day, CAST(isodow(day) AS INTEGER) AS weekday,
    CAST((day(day) + isodow(month_start) - 1 - 1) // 7 + 1 AS INTEGER) AS week_of_month,
    day BETWEEN b AND f AS in_range
FROM d
