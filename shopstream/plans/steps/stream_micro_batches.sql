-- Each topic's messages per five seconds of arrival time.
SELECT source, make_timestamp(epoch_us(arrival_ts) // 5000000 * 5000000) AS batch_start, count(*) AS messages
FROM (
    SELECT 'startup_log' AS source, arrival_ts FROM startup_log
    UNION ALL SELECT 'event_log', arrival_ts FROM event_log
    UNION ALL SELECT 'order_info', arrival_ts FROM order_info
    UNION ALL SELECT 'order_detail', arrival_ts FROM order_detail
    UNION ALL SELECT 'user_info', arrival_ts FROM user_info
)
GROUP BY ALL
