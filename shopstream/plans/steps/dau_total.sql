-- Each day's active and new devices.
-- uses: active_devices
SELECT report_date, count(*) AS dau, count(*) FILTER (report_date = first_date) AS new_mid
FROM active_devices
GROUP BY report_date
