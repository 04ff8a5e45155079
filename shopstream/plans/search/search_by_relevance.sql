-- Every request's page of hits by BM25 (k1 = 1.2, b = 0.75) over the searched day's sales.
-- uses: sale_job, tokenized_texts, search_hits
WITH documents AS (
    SELECT dt, order_detail_id, tokens, len(tokens) / avg(len(tokens)) OVER same_day AS relative_length,
           count(*) OVER same_day AS documents
    FROM sale_job JOIN tokenized_texts ON text = sku_name
    WHERE len(tokens) > 0
    WINDOW same_day AS (PARTITION BY dt)
),
postings AS (
    SELECT order_detail_id, token, count(*) AS repeats, relative_length, documents,
           count(*) OVER (PARTITION BY dt, token) AS holders
    FROM (SELECT *, unnest(tokens) AS token FROM documents)
    GROUP BY dt, order_detail_id, token, relative_length, documents
),
scores AS (
    SELECT request_id, order_detail_id,
           CAST(sum(CAST(
               ln(1 + (documents - holders + 0.5) / (holders + 0.5))
                   * repeats * 2.2 / (repeats + 1.2 * (0.25 + 0.75 * relative_length))
               AS DECIMAL(18, 9)
           )) AS DOUBLE) AS score
    FROM search_hits
    JOIN search_requests USING (request_id)
    JOIN tokenized_texts ON text = keyword
    JOIN postings USING (order_detail_id)
    WHERE list_contains(tokens, token)
    GROUP BY ALL
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, order_detail_id) AS hit_no, score,
       order_detail_id, order_id, user_id, sku_id, sku_name, sku_price, user_gender, user_age, user_level
FROM search_hits JOIN scores USING (request_id, order_detail_id)
WHERE start_page >= 1 AND page_size >= 1
QUALIFY hit_no > (CAST(start_page AS BIGINT) - 1) * page_size AND hit_no <= CAST(start_page AS BIGINT) * page_size
