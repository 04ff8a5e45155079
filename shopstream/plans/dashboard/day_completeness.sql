-- Each day's devices and orders that had arrived some hours after its end.
-- uses: launches, current_orders
WITH counted AS (
    SELECT report_date, 'dau' AS id, mid AS member, arrival_ts FROM launches
    UNION ALL
    SELECT CAST(create_date AS DATE), 'orders', id, arrival_ts FROM current_orders
)
SELECT report_date, id, wait_h,
       count(DISTINCT member) FILTER (epoch_us(arrival_ts) < epoch_us(report_date + to_hours(24 + wait_h))) AS arrived,
       count(DISTINCT member) AS total, floor(arrived * 1000 / total + 0.5) / 10 AS share
FROM (SELECT *, unnest([0, 1, 6, 24]) AS wait_h FROM counted)
GROUP BY report_date, id, wait_h
