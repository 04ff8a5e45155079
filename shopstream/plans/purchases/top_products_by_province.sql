-- The three products with the highest revenue per province and day.
-- uses: ordered_lines
SELECT dt, province_id,
       CAST(row_number() OVER (PARTITION BY dt, province_id ORDER BY sum(amount) DESC, sku_id) AS INTEGER) AS place,
       province_name, sku_id, CAST(sum(units) AS BIGINT) AS units, CAST(sum(amount) AS DOUBLE) AS amount
FROM ordered_lines JOIN province_info USING (province_id)
WHERE sku_id <> '' AND units IS NOT NULL
GROUP BY dt, province_id, province_name, sku_id
QUALIFY place <= 3
