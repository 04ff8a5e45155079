-- Each day's curves as JSON objects.
-- uses: hourly_series
WITH written AS (
    SELECT *, if(id = 'dau', CAST(CAST(value AS HUGEINT) AS VARCHAR), CAST(value AS VARCHAR)) AS number
    FROM hourly_series
)
SELECT report_date, id, CAST(count(*) AS INTEGER) AS hours,
       '{' || string_agg('"' || report_hour || '":' || number, ',' ORDER BY report_hour) || '}' AS series
FROM written
GROUP BY report_date, id
