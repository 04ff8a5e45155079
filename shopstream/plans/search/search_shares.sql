-- Every request's total and shares.
-- uses: search_hits
WITH counted AS (
    SELECT request_id, count(order_detail_id) AS total, count(*) FILTER (user_age < 20) AS under_20,
           count(*) FILTER (user_age BETWEEN 20 AND 29) AS age_20_29, count(*) FILTER (user_age >= 30) AS age_30_plus,
           count(*) FILTER (user_gender = 'M') AS male, count(*) FILTER (user_gender = 'F') AS female
    FROM search_requests LEFT JOIN search_hits USING (request_id)
    GROUP BY request_id
)
SELECT request_id, total, floor(COLUMNS(* EXCLUDE (request_id, total)) * 1000 / greatest(total, 1) + 0.5) / 10
FROM counted
