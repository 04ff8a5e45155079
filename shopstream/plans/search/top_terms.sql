-- Each day's ten most frequent values of four sale fields.
-- uses: sale_job
SELECT dt, field, CAST(row_number() OVER (PARTITION BY dt, field ORDER BY count(*) DESC, term) AS INTEGER) AS place,
       term, count(*) AS hits
FROM sale_job UNPIVOT (term FOR field IN (sku_id, sku_name, user_id, user_level))
GROUP BY dt, field, term
QUALIFY place <= 10
