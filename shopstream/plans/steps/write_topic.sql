-- The published messages of each topic and day.
-- uses: route_logs, route_changes
WITH routed AS (
    SELECT topic, arrival_ts FROM route_logs JOIN raw_logs USING (seq)
    UNION ALL
    SELECT topic, arrival_ts FROM route_changes JOIN (SELECT DISTINCT seq, arrival_ts FROM change_log) USING (seq)
)
SELECT topic, strftime(make_timestamp(epoch_us(arrival_ts)), '%Y-%m-%d') AS dt, count(*) AS messages
FROM routed
WHERE topic NOT IN ('rejected', 'rejected_changes')
GROUP BY ALL
