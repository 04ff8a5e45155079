-- The five most clicked items of every hour that ends on a quarter hour.
-- uses: actions
WITH windowed AS (
    SELECT DISTINCT seq, itemid, make_timestamp((ts // 900000 + unnest([1, 2, 3, 4])) * 900000000) AS window_end
    FROM actions
    WHERE evid = 'clickItem' AND itemid <> ''
)
SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, itemid) AS INTEGER) AS place,
       itemid, count(*) AS clicks
FROM windowed
GROUP BY window_end, itemid
QUALIFY place <= 5
