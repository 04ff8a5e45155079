-- Devices by the hour of their first launch of the day.
-- uses: active_devices
SELECT log_date, log_hour, count(*) AS devices FROM active_devices GROUP BY ALL
