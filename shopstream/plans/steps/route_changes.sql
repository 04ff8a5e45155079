-- The topic of each published row and of each malformed entry.
-- uses: change_entries, row_images
SELECT seq, pos,
       CASE WHEN table_name = 'order_info' AND change_type = 'INSERT' THEN 'order'
            WHEN table_name = 'order_detail' AND change_type = 'INSERT' THEN 'order_detail'
            WHEN table_name = 'user_info' AND change_type IN ('INSERT', 'UPDATE') THEN 'user' END AS topic
FROM row_images
WHERE topic IS NOT NULL
UNION ALL
SELECT seq, 0, 'rejected_changes' FROM change_log ANTI JOIN change_entries USING (seq)
