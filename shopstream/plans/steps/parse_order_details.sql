-- The change log's valid new order lines.
-- uses: row_images
SELECT seq, pos, image ->> 'id' AS order_detail_id, image ->> 'order_id' AS order_id, image ->> 'sku_id' AS sku_id,
       image ->> 'sku_name' AS sku_name, image ->> 'img_url' AS img_url,
       try_cast(image ->> 'order_price' AS DOUBLE) AS sku_price,
       CASE WHEN regexp_full_match(image ->> 'sku_num', '[0-9]{1,6}')
            THEN nullif(CAST(image ->> 'sku_num' AS INTEGER), 0) END AS units
FROM row_images
WHERE table_name = 'order_detail' AND change_type = 'INSERT' AND order_detail_id <> '' AND order_id <> ''
  AND regexp_full_match(image ->> 'order_price', '-?[0-9]{1,14}(\.[0-9]{1,2})?')
