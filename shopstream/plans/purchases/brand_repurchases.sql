-- Each brand's buyers per month, by their number of days with an order.
-- uses: ordered_lines
WITH habits AS (
    SELECT dt[1:7] AS month, tm_id, user_id, count(DISTINCT dt) AS order_days
    FROM ordered_lines JOIN sku_info USING (sku_id)
    WHERE user_id <> '' AND tm_id <> ''
    GROUP BY ALL
)
SELECT month, tm_id, count(*) AS buyers, count(*) FILTER (order_days >= 2) AS repeat_buyers,
       count(*) FILTER (order_days >= 3) AS loyal_buyers,
       floor(repeat_buyers * 1000 / buyers + 0.5) / 10 AS repeat_share
FROM habits
GROUP BY month, tm_id
