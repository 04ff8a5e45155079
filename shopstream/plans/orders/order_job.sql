-- The order table, with phones masked.
-- uses: current_orders
SELECT * EXCLUDE (seq, arrival_ts, created)
       REPLACE (left(consignee_tel, 3) || '****' || substr(consignee_tel, 8) AS consignee_tel,
                CAST(total_amount AS DOUBLE) AS total_amount)
FROM current_orders
