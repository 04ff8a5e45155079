-- The whole shop's activity in every five-minute window, found by copying each action into its sixty windows.
-- uses: actions
SELECT make_timestamp(end_ms * 1000) AS window_end, count(*) AS actions,
       count(*) FILTER (evid = 'coupon') AS coupons, count(*) FILTER (evid = 'clickItem') AS clicks
FROM (SELECT evid, (ts // 5000 + unnest(range(1, 61))) * 5000 AS end_ms FROM actions)
GROUP BY end_ms
