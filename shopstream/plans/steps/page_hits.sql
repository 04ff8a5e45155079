-- The first twenty sales whose name has both characters of the keyword.
-- uses: sale_job
SELECT * FROM sale_job WHERE contains(sku_name, '手') AND contains(sku_name, '机') ORDER BY order_detail_id LIMIT 20
