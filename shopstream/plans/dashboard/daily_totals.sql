-- The three headline figures of every day.
-- uses: active_devices, hourly_series
WITH days AS (
    SELECT report_date, coalesce(sum(value) FILTER (id = 'dau'), 0) AS dau,
           sum(value) FILTER (id = 'order_amount') AS order_amount,
           (SELECT count(DISTINCT mid) FROM active_devices WHERE first_date = series.report_date) AS new_mid
    FROM hourly_series AS series
    GROUP BY report_date
)
SELECT report_date, 'dau' AS id, 1 AS position, 'Active devices' AS name, CAST(dau AS DOUBLE) AS value FROM days
UNION ALL
SELECT report_date, 'new_mid', 2, 'New devices', new_mid FROM days
UNION ALL
SELECT report_date, 'order_amount', 3, 'Order revenue', order_amount FROM days
