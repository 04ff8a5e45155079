-- The change log's images of orders that have an id, with their amount and times where these are valid.
-- uses: row_images
SELECT DISTINCT seq, pos, arrival_ts, change_type, image ->> 'id' AS id, image ->> 'user_id' AS user_id,
       image ->> 'order_status' AS order_status, image ->> 'create_time' AS create_time,
       image ->> 'operate_time' AS operate_time, image ->> 'expire_time' AS expire_time,
       image ->> 'tracking_no' AS tracking_no,
       CASE WHEN regexp_full_match(image ->> 'total_amount', '-?[0-9]{1,14}(\.[0-9]{1,2})?')
            THEN CAST(image ->> 'total_amount' AS DECIMAL(16, 2)) END AS total_amount,
       strftime(try_cast(create_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = create_time AS valid_create_time,
       strftime(try_cast(operate_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = operate_time AS valid_operate_time,
       strftime(try_cast(expire_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = expire_time AS valid_expire_time
FROM row_images
WHERE table_name = 'order_info' AND (image ->> 'id') <> ''
