-- The sale table from the change log's images.
-- uses: row_images, order_changes
WITH line_images AS (
    SELECT seq, pos, arrival_ts, image ->> 'id' AS id, image ->> 'order_id' AS order_id, image ->> 'sku_id' AS sku_id,
           image ->> 'sku_name' AS sku_name, image ->> 'order_price' AS order_price
    FROM row_images
    WHERE table_name = 'order_detail' AND change_type = 'INSERT'
),
user_images AS (
    SELECT seq, pos, arrival_ts, image ->> 'id' AS id, image ->> 'gender' AS gender, image ->> 'birthday' AS birthday,
           image ->> 'user_level' AS user_level
    FROM row_images
    WHERE table_name = 'user_info' AND change_type IN ('INSERT', 'UPDATE')
)
SELECT l.id AS order_detail_id, order_id, order_status, create_time, user_id, sku_id, gender AS user_gender,
       CASE WHEN strftime(try_cast(birthday AS DATE), '%Y-%m-%d') = birthday
            THEN CAST(trunc((try_cast(create_time[1:10] AS DATE) - try_cast(birthday AS DATE)) / 365) AS INTEGER)
            ELSE 0 END AS user_age,
       user_level, try_cast(order_price AS DOUBLE) AS sku_price, sku_name, create_time[1:10] AS dt
FROM order_changes AS o
JOIN line_images AS l ON l.order_id = o.id AND abs(epoch_us(l.arrival_ts) - epoch_us(o.arrival_ts)) <= 600000000
LEFT JOIN user_images AS u ON u.id = o.user_id AND u.id <> '' AND u.arrival_ts <= greatest(o.arrival_ts, l.arrival_ts)
WHERE o.change_type = 'INSERT' AND valid_create_time AND total_amount IS NOT NULL
  AND l.id <> '' AND regexp_full_match(order_price, '-?[0-9]{1,14}(\.[0-9]{1,2})?')
QUALIFY row_number() OVER (
    PARTITION BY l.id
    ORDER BY l.seq DESC, l.pos DESC, o.seq DESC, o.pos DESC, u.arrival_ts DESC, u.seq DESC, u.pos DESC
) = 1
