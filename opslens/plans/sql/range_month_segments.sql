-- Each one-time period's Moscow date range cut into one clipped segment per calendar month.
WITH r AS (
    SELECT tp.timeperiodid AS range_id,
        CAST(timezone('Europe/Moscow', to_timestamp(tp.start_date)) AS DATE) AS b,
        CAST(timezone('Europe/Moscow', to_timestamp(tp.start_date + tp.period - 1)) AS DATE) AS f
    FROM (SELECT unnest(timeperiods) AS tp FROM maintenances) WHERE tp.timeperiod_type = 0
), m AS (
    SELECT range_id, b, f, CAST(unnest(generate_series(date_trunc('month', b), date_trunc('month', f), INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM r WHERE b <= f
)
SELECT range_id, month_start, greatest(b, month_start) AS seg_begin, least(f, CAST(last_day(month_start) AS DATE)) AS seg_end,
    CAST(least(f, CAST(last_day(month_start) AS DATE)) - greatest(b, month_start) + 1 AS INTEGER) AS days
FROM m
