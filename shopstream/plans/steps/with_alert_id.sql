-- Every window that breaks the coupon rule, with the alert of its device and minute.
-- uses: abusive_windows
SELECT mid || '_' || (end_ms - 1) // 60000 AS alert_id, mid, make_timestamp(end_ms * 1000) AS window_end
FROM abusive_windows
