-- The archived messages of each day.
-- uses: posts
SELECT strftime(moment, '%Y-%m-%d') AS dt, count(*) AS messages, min(ts) AS first_ts, max(ts) AS last_ts
FROM posts
WHERE doc IS NOT NULL
GROUP BY ALL
