-- The decoded messages of the startup topic.
-- uses: posts
SELECT seq, moment AS arrival_ts, doc ->> 'type' AS log_type, doc ->> 'mid' AS mid, doc ->> 'uid' AS uid,
       doc ->> 'os' AS os, doc ->> 'appid' AS appid, doc ->> 'area' AS area, doc ->> 'ch' AS ch, doc ->> 'vs' AS vs, ts
FROM posts
WHERE (doc ->> 'type') = 'startup'
