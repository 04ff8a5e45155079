-- Devices that coupon taking connects, found by listing everything that each one reaches.
-- uses: actions
WITH RECURSIVE links AS (
    SELECT mid, uid FROM actions WHERE evid = 'coupon' AND uid <> '' GROUP BY mid, uid
    QUALIFY count(*) OVER (PARTITION BY mid) <= 100
),
reaches AS (
    SELECT mid, mid AS reached FROM links
    UNION
    SELECT reaches.mid, onward.mid
    FROM reaches JOIN links AS used ON used.mid = reached JOIN links AS onward ON onward.uid = used.uid
)
SELECT reaches.mid, min(reached) AS ring_id, count(DISTINCT reached) AS ring_devices,
       count(DISTINCT uid) AS ring_accounts
FROM reaches JOIN links ON links.mid = reached
GROUP BY reaches.mid
HAVING ring_accounts >= 3
