-- Every request's page of hits.
-- uses: search_hits
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY order_detail_id) AS hit_no, order_detail_id,
       order_id, user_id, sku_id, sku_name, sku_price, user_gender, user_age, user_level
FROM search_hits
WHERE start_page >= 1 AND page_size >= 1
QUALIFY hit_no > (CAST(start_page AS BIGINT) - 1) * page_size AND hit_no <= CAST(start_page AS BIGINT) * page_size
