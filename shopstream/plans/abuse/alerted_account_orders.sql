-- Orders from five minutes before to a day after an alert that names their buyer.
-- uses: coupon_alerts, current_orders
SELECT id AS order_id, user_id, create_time, CAST(total_amount AS DOUBLE) AS total_amount, count(*) AS alerts,
       count(DISTINCT mid) AS devices, first(alert_id ORDER BY ts, mid) AS first_alert_id
FROM current_orders JOIN (SELECT alert_id, mid, ts, unnest(uids) AS user_id FROM coupon_alerts) USING (user_id)
WHERE epoch_ms(created) BETWEEN ts - 300000 AND ts + 86400000
GROUP BY ALL
