-- Every topic message that fails a check, with the first check that it fails.
-- uses: launches, actions, order_messages, line_messages
WITH judged AS (
    SELECT 'startup_log' AS source, seq, arrival_ts, if(mid <> '', 'bad_time', 'bad_key') AS reason
    FROM startup_log ANTI JOIN launches USING (seq)
    UNION ALL
    SELECT 'event_log', seq, arrival_ts, if(mid <> '', 'bad_time', 'bad_key')
    FROM event_log ANTI JOIN actions USING (seq)
    UNION ALL
    SELECT 'order_info', seq, arrival_ts,
           CASE WHEN coalesce(id, '') = '' THEN 'bad_key'
                WHEN strftime(try_cast(create_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = create_time
                    THEN 'bad_amount'
                ELSE 'bad_time' END
    FROM order_info ANTI JOIN order_messages USING (seq)
    UNION ALL
    SELECT 'order_detail', seq, arrival_ts, if(id <> '' AND order_id <> '', 'bad_amount', 'bad_key')
    FROM order_detail ANTI JOIN line_messages USING (seq)
    UNION ALL
    SELECT 'user_info', seq, arrival_ts, 'bad_key' FROM user_info WHERE coalesce(id, '') = ''
)
SELECT DISTINCT source, seq, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts, reason FROM judged
