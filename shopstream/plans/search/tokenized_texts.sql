-- The tokens of every product name and keyword.
SELECT text, regexp_extract_all(regexp_replace(lower(text), '(\p{Han})', ' \1 ', 'g'), '[\p{Han}\p{L}\p{N}]+') AS tokens
FROM (SELECT sku_name AS text FROM order_detail UNION SELECT keyword FROM search_requests)
