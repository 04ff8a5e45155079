-- Every logged request with each of its hits.
-- uses: sale_job, tokenized_texts
SELECT request_id, start_page, page_size, sale_job.*
FROM search_requests
JOIN sale_job ON dt = search_date
JOIN tokenized_texts AS wanted ON wanted.text = keyword
JOIN tokenized_texts AS offered ON offered.text = sku_name
WHERE len(wanted.tokens) > 0 AND list_has_all(offered.tokens, wanted.tokens)
