-- Problem counts over every grouping of UTC day and severity.
SELECT CAST(to_timestamp(clock) AT TIME ZONE 'UTC' AS DATE) AS day, severity,
    count(*) AS problems,
    count(*) FILTER (WHERE acknowledged = 1) AS acknowledged,
    count(*) FILTER (WHERE r_clock = 0) AS open
FROM problems
GROUP BY CUBE (day, severity)
