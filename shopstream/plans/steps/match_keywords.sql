-- Every request's hits per product name.
-- uses: search_hits
SELECT request_id, sku_name, count(*) AS hits FROM search_hits GROUP BY ALL
