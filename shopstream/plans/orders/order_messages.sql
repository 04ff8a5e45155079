-- Accepted order messages with their amount, time, date and hour.
SELECT * REPLACE (try_cast(total_amount AS DECIMAL(16, 2)) AS total_amount),
       try_cast(create_time AS TIMESTAMP) AS created,
       strftime(created, '%Y-%m-%d') AS create_date, strftime(created, '%H') AS create_hour
FROM order_info
WHERE id <> '' AND strftime(created, '%Y-%m-%d %H:%M:%S') = create_time
  AND regexp_full_match(total_amount, '-?[0-9]{1,14}(\.[0-9]{1,2})?')
