-- Hourly hits and prices of every searched keyword.
-- uses: matched_lines, tokenized_texts
WITH keywords AS (SELECT DISTINCT keyword, tokens FROM search_requests JOIN tokenized_texts ON text = keyword),
matches AS (
    SELECT keyword, text AS sku_name
    FROM keywords JOIN tokenized_texts ON list_has_all(tokenized_texts.tokens, keywords.tokens)
    WHERE len(keywords.tokens) > 0
)
SELECT keyword, dt, create_time[12:13] AS create_hour, count(*) AS hits, CAST(sum(sku_price) AS DOUBLE) AS price_sum
FROM matched_lines JOIN matches USING (sku_name)
GROUP BY ALL
