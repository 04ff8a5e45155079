-- Coupon alerts with their evidence as text.
-- uses: coupon_alerts
SELECT alert_id, mid, ts, array_to_string(uids, ',') AS uids, coalesce(array_to_string(item_ids, ','), '') AS item_ids,
       array_to_string(events, ',') AS events
FROM coupon_alerts
