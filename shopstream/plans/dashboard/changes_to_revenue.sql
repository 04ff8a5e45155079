-- Hourly revenue of the orders that the change log inserts.
-- uses: order_changes
WITH inserted AS (
    SELECT * FROM order_changes
    WHERE change_type = 'INSERT' AND valid_create_time AND total_amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) = 1
)
SELECT create_time[1:10] AS create_date, create_time[12:13] AS create_hour, count(*) AS orders,
       CAST(sum(total_amount) AS DOUBLE) AS order_amount
FROM inserted
GROUP BY ALL
