-- The last such window of each device and minute.
-- uses: abusive_windows
SELECT mid || '_' || (end_ms - 1) // 60000 AS alert_id, mid, end_ms - 1 AS ts, uids, item_ids, events
FROM abusive_windows
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY end_ms DESC) = 1
