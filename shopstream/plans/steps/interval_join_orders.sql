-- Sales before their buyer is added.
-- uses: matched_lines
SELECT * EXCLUDE (completed) REPLACE (CAST(sku_price AS DOUBLE) AS sku_price) FROM matched_lines
