-- Visits per device, ended by more than 30 idle minutes.
-- uses: launches, actions
WITH logs AS (
    SELECT true AS is_launch, seq, mid, uid, ts, NULL AS evid FROM launches
    UNION
    SELECT false, seq, mid, uid, ts, evid FROM actions
),
gaps AS (SELECT *, ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) AS gap FROM logs),
numbered AS (SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY mid ORDER BY ts) AS visit FROM gaps)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) FILTER (is_launch) AS launches,
       count(*) FILTER (NOT is_launch) AS actions, count(*) FILTER (evid = 'coupon') AS coupons,
       count(DISTINCT nullif(uid, '')) AS accounts
FROM numbered
GROUP BY mid, visit
