-- The topic of each post.
-- uses: posts
SELECT seq,
       CASE WHEN doc IS NULL THEN 'rejected' WHEN (doc ->> 'type') = 'startup' THEN 'startup' ELSE 'event' END AS topic
FROM posts
