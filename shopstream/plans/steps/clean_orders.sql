-- The change log's valid new orders, with date, hour and masked phone.
-- uses: row_images, order_changes
SELECT seq, pos, id, image ->> 'province_id' AS province_id, image ->> 'consignee' AS consignee,
       image ->> 'order_comment' AS order_comment,
       left(image ->> 'consignee_tel', 3) || '****' || substr(image ->> 'consignee_tel', 8) AS consignee_tel,
       order_status, image ->> 'payment_way' AS payment_way, user_id, image ->> 'img_url' AS img_url,
       CAST(total_amount AS DOUBLE) AS total_amount, expire_time, image ->> 'delivery_address' AS delivery_address,
       create_time, operate_time, tracking_no, image ->> 'parent_order_id' AS parent_order_id,
       image ->> 'out_trade_no' AS out_trade_no, image ->> 'trade_body' AS trade_body,
       create_time[1:10] AS create_date, create_time[12:13] AS create_hour
FROM row_images JOIN order_changes USING (seq, pos, change_type)
WHERE change_type = 'INSERT' AND valid_create_time AND total_amount IS NOT NULL
