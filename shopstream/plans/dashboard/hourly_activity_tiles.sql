-- The hourly tiles of every day with a launch.
-- uses: launches
WITH hours AS (SELECT DISTINCT report_date AS day, printf('%02d', unnest(range(24))) AS report_hour FROM launches),
joined AS (SELECT make_timestamp(min(epoch_us(arrival_ts))) AS moment FROM user_info WHERE id <> '' GROUP BY id)
SELECT day AS report_date, report_hour,
       count(DISTINCT seq) FILTER (log_hour = report_hour) AS launches,
       count(DISTINCT mid) FILTER (log_hour = report_hour) AS active_devices,
       count(DISTINCT uid) FILTER (log_hour = report_hour AND uid <> '') AS active_accounts,
       count(DISTINCT mid) FILTER (log_hour <= report_hour) AS running_dau,
       (SELECT count(*) FROM joined WHERE CAST(moment AS DATE) = day AND strftime(moment, '%H') = report_hour)
           AS new_accounts
FROM hours JOIN launches ON launches.report_date = day
GROUP BY day, report_hour
