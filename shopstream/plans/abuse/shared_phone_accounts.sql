-- Delivery phones of three or more accounts, masked.
-- uses: current_orders
SELECT first(id ORDER BY create_time, id) AS first_order_id,
       left(consignee_tel, 3) || '****' || right(consignee_tel, 4) AS masked_tel,
       count(DISTINCT user_id) AS accounts, count(*) AS orders, CAST(sum(total_amount) AS DOUBLE) AS order_amount
FROM current_orders
WHERE user_id <> '' AND regexp_full_match(consignee_tel, '[0-9]{11}')
GROUP BY consignee_tel
HAVING accounts >= 3
