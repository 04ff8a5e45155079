-- Nine variants of the coupon rule against analysts' verdicts.
-- uses: actions
WITH rules AS (SELECT window_s, unnest([2, 3, 5]) AS min_accounts FROM (SELECT unnest([60, 300, 900]) AS window_s)),
windowed AS (
    SELECT mid, uid, evid, window_s, ts // 5000 + unnest(range(window_s // 5)) AS slot
    FROM (SELECT *, unnest([60, 300, 900]) AS window_s FROM actions WHERE evid IN ('coupon', 'clickItem'))
),
calm AS (
    SELECT mid, window_s, count(DISTINCT nullif(uid, '')) AS accounts
    FROM windowed
    GROUP BY mid, window_s, slot
    HAVING bool_and(evid = 'coupon')
),
caught AS (
    SELECT DISTINCT window_s, min_accounts, mid FROM rules JOIN calm USING (window_s) WHERE accounts >= min_accounts
),
verdicts AS (
    SELECT mid, last(is_abuse ORDER BY reviewed_at, review_id) AS verdict
    FROM device_reviews
    WHERE is_abuse IS NOT NULL
    GROUP BY mid
)
SELECT window_s, min_accounts, count(mid) AS flagged, count(*) FILTER (verdict) AS confirmed,
       count(*) FILTER (NOT verdict) AS cleared, (SELECT count(*) FROM verdicts WHERE verdict) - confirmed AS missed
FROM rules LEFT JOIN caught USING (window_s, min_accounts) LEFT JOIN verdicts USING (mid)
GROUP BY window_s, min_accounts
