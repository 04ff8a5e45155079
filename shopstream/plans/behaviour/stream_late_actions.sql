-- Timely and late actions per hour.
-- uses: actions
WITH lags AS (SELECT DISTINCT seq, log_date, log_hour, evid, epoch_us(arrival_ts) // 1000 - ts AS lag_ms FROM actions)
SELECT log_date, log_hour, count(*) FILTER (lag_ms <= 600000) AS timely, count(*) FILTER (lag_ms > 600000) AS late,
       count(*) FILTER (lag_ms > 600000 AND evid = 'coupon') AS late_coupons, max(lag_ms) AS max_lag_ms
FROM lags
GROUP BY ALL
