-- Orders created unpaid that were paid after their time limit or never.
-- uses: order_changes
WITH created AS (
    SELECT * FROM order_changes WHERE change_type = 'INSERT'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq, pos) = 1
),
payments AS (
    SELECT id, min(operate_time) AS paid_time
    FROM order_changes
    WHERE change_type = 'UPDATE' AND order_status = 'paid' AND valid_operate_time
    GROUP BY id
)
SELECT id, user_id, expire_time, paid_time, if(paid_time IS NULL, 'never_paid', 'paid_late') AS outcome
FROM created LEFT JOIN payments USING (id)
WHERE order_status = 'unpaid' AND valid_expire_time AND (paid_time IS NULL OR paid_time > expire_time)
