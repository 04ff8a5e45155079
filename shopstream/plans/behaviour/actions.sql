-- Accepted actions with their UTC date and hour.
SELECT *, CAST(make_timestamp(ts * 1000) AS DATE) AS report_date, CAST(report_date AS VARCHAR) AS log_date,
       strftime(make_timestamp(ts * 1000), '%H') AS log_hour
FROM event_log
WHERE mid <> '' AND ts BETWEEN 0 AND 4102444799999
