-- Every request's totals without and with the dictionary.
-- uses: sale_job, tokenized_texts, search_hits
WITH pattern AS (
    SELECT '(' || coalesce(string_agg(word || '|', '' ORDER BY length(word) DESC), '') || '\p{Han})' AS words_first
    FROM search_words
    WHERE regexp_full_match(word, '\p{Han}+')
),
cut AS (
    SELECT text, regexp_extract_all(
        regexp_replace(lower(text), (SELECT words_first FROM pattern), ' \1 ', 'g'), '[\p{Han}\p{L}\p{N}]+'
    ) AS tokens
    FROM tokenized_texts
),
dictionary_hits AS (
    SELECT request_id
    FROM search_requests
    JOIN sale_job ON dt = search_date
    JOIN cut AS wanted ON wanted.text = keyword
    JOIN cut AS offered ON offered.text = sku_name
    WHERE len(wanted.tokens) > 0 AND list_has_all(offered.tokens, wanted.tokens)
)
SELECT request_id, (SELECT count(*) FROM search_hits WHERE request_id = r.request_id) AS plain_total,
       (SELECT count(*) FROM dictionary_hits WHERE request_id = r.request_id) AS dictionary_total
FROM search_requests AS r
