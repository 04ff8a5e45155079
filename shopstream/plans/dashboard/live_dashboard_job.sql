-- The headline figures at every tick, each counted anew from all rows known by then.
-- uses: launches, order_messages
WITH seen AS (
    SELECT mid, report_date, min(epoch_us(arrival_ts) // 5000000 * 5000000) AS tick_us FROM launches GROUP BY ALL
), sent AS (
    SELECT DISTINCT id, seq, create_date, total_amount, epoch_us(arrival_ts) // 5000000 * 5000000 AS tick_us
    FROM order_messages
), ticks AS (
    SELECT tick_us, CAST(make_timestamp(tick_us) AS DATE) AS report_date
    FROM (SELECT epoch_us(arrival_ts) // 5000000 * 5000000 AS tick_us FROM launches UNION SELECT tick_us FROM sent)
), devices AS (
    SELECT *, (SELECT min(tick_us) FROM seen e WHERE e.mid = s.mid AND e.report_date < s.report_date) AS old_from
    FROM seen s
), versions AS (
    SELECT *, (SELECT min(tick_us) FROM sent l WHERE l.id = s.id AND l.seq > s.seq) AS replaced_at FROM sent s
), active AS (
    SELECT t.tick_us, count(*) AS dau, count(*) FILTER (old_from IS NULL OR old_from > t.tick_us) AS new_mid
    FROM ticks t JOIN devices d ON d.report_date = t.report_date AND d.tick_us <= t.tick_us
    GROUP BY ALL
), revenue AS (
    SELECT t.tick_us, sum(total_amount) AS order_amount
    FROM ticks t JOIN versions v ON v.create_date = CAST(t.report_date AS VARCHAR) AND v.tick_us <= t.tick_us
    WHERE replaced_at IS NULL OR replaced_at > t.tick_us
    GROUP BY ALL
)
SELECT make_timestamp(tick_us) AS tick, report_date, coalesce(dau, 0) AS dau, coalesce(new_mid, 0) AS new_mid,
       CAST(order_amount AS DOUBLE) AS order_amount
FROM ticks LEFT JOIN active USING (tick_us) LEFT JOIN revenue USING (tick_us)
