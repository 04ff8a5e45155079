-- The orders whose last change is no delete.
-- uses: order_changes
SELECT id, user_id, order_status, create_time, operate_time, tracking_no,
       CAST(total_amount AS DOUBLE) AS total_amount, change_type AS last_type, seq
FROM order_changes
WHERE change_type IN ('INSERT', 'UPDATE', 'DELETE')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) = 1 AND change_type <> 'DELETE'
