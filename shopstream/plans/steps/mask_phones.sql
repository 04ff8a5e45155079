-- Every order message with its phone masked.
SELECT * REPLACE (left(consignee_tel, 3) || '****' || substr(consignee_tel, 8) AS consignee_tel) FROM order_info
