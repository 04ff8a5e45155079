-- Each order's last valid insert, grouped by what its last change made of it.
-- uses: order_changes
WITH inserted AS (
    SELECT id, create_time[1:10] AS create_date, total_amount
    FROM order_changes
    WHERE change_type = 'INSERT' AND valid_create_time AND total_amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) = 1
), fates AS (
    SELECT id, if(change_type = 'DELETE', 'deleted', coalesce(nullif(order_status, ''), 'unknown')) AS fate
    FROM order_changes
    WHERE change_type IN ('INSERT', 'UPDATE', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) = 1
)
SELECT create_date, fate, count(*) AS orders, CAST(sum(total_amount) AS DOUBLE) AS order_amount
FROM inserted JOIN fates USING (id)
GROUP BY ALL
