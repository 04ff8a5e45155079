-- Sales before their buyer is added.
-- uses: interval_join_orders
SELECT * FROM interval_join_orders
