-- The posts that name a device, with every launch and action field as text.
-- uses: posts
SELECT seq, doc ->> 'mid' AS mid, doc ->> 'uid' AS uid, doc ->> 'appid' AS appid, doc ->> 'area' AS area,
       doc ->> 'os' AS os, doc ->> 'ch' AS ch, doc ->> 'type' AS log_type, doc ->> 'vs' AS vs,
       doc ->> 'evid' AS evid, doc ->> 'pgid' AS pgid, doc ->> 'npgid' AS npgid, doc ->> 'itemid' AS itemid,
       strftime(moment, '%Y-%m-%d') AS log_date, strftime(moment, '%H') AS log_hour, ts
FROM posts
WHERE (doc ->> 'mid') <> ''
