-- Devices by the hour of their first posted launch of the day.
-- uses: parse_startups
SELECT log_date, log_hour, count(*) AS devices
FROM (SELECT log_date, min(log_hour) AS log_hour FROM parse_startups GROUP BY log_date, mid)
GROUP BY ALL
