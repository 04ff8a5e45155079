-- The last accepted message of each order.
-- uses: order_messages
SELECT * FROM order_messages QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
