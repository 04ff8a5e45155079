-- Devices that shared accounts lead to from alerted ones, layer by layer.
-- uses: actions, coupon_alerts
WITH RECURSIVE links AS (
    SELECT mid, uid FROM actions WHERE uid <> '' GROUP BY mid, uid QUALIFY count(*) OVER (PARTITION BY mid) <= 100
),
spread (mid, hops, source_mid) USING KEY (mid) AS (
    SELECT DISTINCT mid, 0, mid FROM links SEMI JOIN coupon_alerts USING (mid)
    UNION ALL
    SELECT onward.mid, min(spread.hops) + 1, min(spread.source_mid)
    FROM spread
    JOIN links AS used ON used.mid = spread.mid
    JOIN links AS onward ON onward.uid = used.uid
    ANTI JOIN recurring.spread AS known ON known.mid = onward.mid
    GROUP BY onward.mid
)
SELECT * FROM spread
