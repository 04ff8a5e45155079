-- Each day's figures at every level of the category tree.
-- uses: ordered_lines
WITH labelled AS (
    SELECT ordered_lines.*, coalesce(category1_name, 'unknown') AS broad, coalesce(category2_name, 'unknown') AS middle,
           coalesce(category3_name, 'unknown') AS narrow
    FROM ordered_lines LEFT JOIN sku_info USING (sku_id)
    WHERE units IS NOT NULL
)
SELECT dt, CAST(3 - bit_count(grouping(broad, middle, narrow)) AS INTEGER) AS depth, broad AS category1_name,
       middle AS category2_name, narrow AS category3_name, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(amount) AS DOUBLE) AS amount, count(DISTINCT order_id) AS orders,
       count(DISTINCT nullif(user_id, '')) AS buyers
FROM labelled
GROUP BY dt, ROLLUP (broad, middle, narrow)
