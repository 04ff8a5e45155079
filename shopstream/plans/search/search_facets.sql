-- Every request's largest age and gender buckets.
-- uses: search_hits
SELECT request_id, 'age' AS facet, CAST(user_age AS VARCHAR) AS bucket, count(*) AS hits,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY hits DESC, user_age) AS INTEGER) AS place
FROM search_hits
GROUP BY request_id, user_age
QUALIFY place <= 120
UNION ALL
SELECT request_id, 'gender', user_gender, count(*) AS hits,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY hits DESC, user_gender) AS INTEGER) AS place
FROM search_hits
WHERE user_gender IS NOT NULL
GROUP BY request_id, user_gender
QUALIFY place <= 2
