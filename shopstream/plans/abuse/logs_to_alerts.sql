-- Coupon alerts from posted actions.
-- uses: parse_events
WITH windowed AS (SELECT mid, uid, evid, (ts // 5000 + unnest(range(1, 61))) * 5000 - 1 AS last_ms FROM parse_events)
SELECT mid || '_' || last_ms // 60000 AS alert_id, mid, last_ms AS ts,
       string_agg(DISTINCT uid, ',' ORDER BY uid) FILTER (evid = 'coupon' AND uid <> '') AS uids, count(*) AS actions
FROM windowed
GROUP BY mid, last_ms
HAVING count(DISTINCT uid) FILTER (evid = 'coupon' AND uid <> '') >= 3 AND count(*) FILTER (evid = 'clickItem') = 0
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY last_ms DESC) = 1
