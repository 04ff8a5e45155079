-- Every post with its receive time, and its payload as `doc` if that is one JSON object.
SELECT seq, epoch_us(arrival_ts) // 1000 AS ts, make_timestamp(epoch_us(arrival_ts)) AS moment,
       CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
FROM raw_logs
