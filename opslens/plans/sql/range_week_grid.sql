-- Month-view week grid of each one-time period's Moscow date range.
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
), c AS (
    SELECT *, isodow(day) AS wd, (day(day) + isodow(month_start) - 2) // 7 + 1 AS wk FROM d
)
SELECT range_id, month_start, CAST(wk AS INTEGER) AS week_of_month,
    CAST(max(day(day)) FILTER (WHERE wd = 1) AS INTEGER) AS mon, CAST(max(day(day)) FILTER (WHERE wd = 2) AS INTEGER) AS tue,
    CAST(max(day(day)) FILTER (WHERE wd = 3) AS INTEGER) AS wed, CAST(max(day(day)) FILTER (WHERE wd = 4) AS INTEGER) AS thu,
    CAST(max(day(day)) FILTER (WHERE wd = 5) AS INTEGER) AS fri, CAST(max(day(day)) FILTER (WHERE wd = 6) AS INTEGER) AS sat,
    CAST(max(day(day)) FILTER (WHERE wd = 7) AS INTEGER) AS sun,
    CAST(count(*) FILTER (WHERE day BETWEEN b AND f) AS INTEGER) AS in_range_days
FROM c GROUP BY range_id, month_start, wk
