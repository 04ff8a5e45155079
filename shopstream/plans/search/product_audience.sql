-- Every product's sales, buyers and shares.
-- uses: sale_job
WITH counted AS (
    SELECT sku_id, count(*) AS total, count(DISTINCT nullif(user_id, '')) AS buyers,
           count(*) FILTER (user_age < 20) AS under_20, count(*) FILTER (user_age BETWEEN 20 AND 29) AS age_20_29,
           count(*) FILTER (user_age >= 30) AS age_30_plus,
           count(*) FILTER (user_gender = 'M') AS male, count(*) FILTER (user_gender = 'F') AS female
    FROM sale_job
    WHERE sku_id <> ''
    GROUP BY sku_id
)
SELECT sku_id, total, buyers, floor(COLUMNS(* EXCLUDE (sku_id, total, buyers)) * 1000 / total + 0.5) / 10 FROM counted
