-- The window that raises each device's alert of the minute.
-- uses: coupon_alerts
SELECT alert_id, mid, ts FROM coupon_alerts
