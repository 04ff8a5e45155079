-- Every line message's price, where it is valid.
SELECT seq, id, order_price,
       CASE WHEN regexp_full_match(order_price, '-?[0-9]{1,14}(\.[0-9]{1,2})?')
            THEN CAST(order_price AS DOUBLE) END AS sku_price
FROM order_detail
