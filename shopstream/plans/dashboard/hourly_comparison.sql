-- Both curves' 24 hours of every day, against the day before.
-- uses: hourly_series
WITH curves AS (SELECT DISTINCT report_date, unnest(['dau', 'order_amount']) AS id FROM hourly_series),
hours AS (SELECT *, printf('%02d', unnest(range(24))) AS report_hour FROM curves),
day_after AS (SELECT * REPLACE (report_date + 1 AS report_date) FROM hourly_series)
SELECT report_date, id, report_hour, CAST(coalesce(hourly_series.value, 0) AS DOUBLE) AS today,
       CAST(coalesce(day_after.value, 0) AS DOUBLE) AS yesterday
FROM hours
LEFT JOIN hourly_series USING (report_date, id, report_hour)
LEFT JOIN day_after USING (report_date, id, report_hour)
