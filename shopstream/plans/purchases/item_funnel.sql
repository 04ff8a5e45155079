-- Accounts that clicked, then carted, then ordered an item on one day.
-- uses: actions, ordered_lines
WITH clicks AS (
    SELECT report_date, itemid, uid, min(ts) AS clicked_at
    FROM actions
    WHERE evid = 'clickItem' AND uid <> '' AND itemid <> ''
    GROUP BY ALL
),
carts AS (
    SELECT *, (
        SELECT min(ts) FROM actions AS a
        WHERE evid = 'addCart' AND a.report_date = c.report_date AND a.itemid = c.itemid AND a.uid = c.uid
          AND ts >= clicked_at
    ) AS carted_at
    FROM clicks AS c
)
SELECT report_date, itemid, count(*) AS clicked, count(carted_at) AS carted,
       count(*) FILTER (EXISTS (
           SELECT 1 FROM ordered_lines
           WHERE user_id = uid AND sku_id = itemid AND dt = CAST(report_date AS VARCHAR)
             AND ordered_at >= carted_at // 1000 * 1000
       )) AS ordered
FROM carts
GROUP BY report_date, itemid
