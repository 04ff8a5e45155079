-- Every window that breaks the coupon rule, with its evidence as text.
-- uses: abusive_windows
SELECT mid, make_timestamp(end_ms * 1000) AS window_end, array_to_string(uids, ',') AS uids,
       coalesce(array_to_string(item_ids, ','), '') AS item_ids, array_to_string(events, ',') AS events
FROM abusive_windows
