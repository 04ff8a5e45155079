-- Moves between order statuses per day, with their waits.
-- uses: order_changes
WITH entering AS (
    SELECT * FROM order_changes
    WHERE change_type IN ('INSERT', 'UPDATE') AND order_status <> ''
    QUALIFY order_status IS DISTINCT FROM lag(order_status) OVER (PARTITION BY id ORDER BY seq, pos)
),
moved AS (
    SELECT CAST(make_timestamp(epoch_us(arrival_ts)) AS DATE) AS report_date,
           lag(order_status) OVER history AS from_status, order_status AS to_status,
           (epoch_us(arrival_ts) - lag(epoch_us(arrival_ts)) OVER history) / 1e6 AS wait_s
    FROM entering
    WINDOW history AS (PARTITION BY id ORDER BY seq, pos)
)
SELECT report_date, from_status, to_status, count(*) AS moves, avg(wait_s) AS mean_wait_s, max(wait_s) AS max_wait_s
FROM moved
WHERE from_status IS NOT NULL
GROUP BY ALL
