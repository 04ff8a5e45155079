-- Order and line messages without a partner within 600 seconds.
-- uses: order_messages, line_messages
WITH partners AS (
    SELECT o.seq AS order_seq, l.seq AS line_seq
    FROM order_messages AS o
    JOIN line_messages AS l ON l.order_id = o.id AND abs(epoch_us(l.arrival_ts) - epoch_us(o.arrival_ts)) <= 600000000
)
SELECT 'order' AS side, seq, id AS order_id, NULL AS order_detail_id, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts
FROM order_messages ANTI JOIN partners ON seq = order_seq
UNION
SELECT 'line', seq, order_id, id, make_timestamp(epoch_us(arrival_ts))
FROM line_messages ANTI JOIN partners ON seq = line_seq
