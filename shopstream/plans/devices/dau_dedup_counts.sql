-- Per five-second batch: launches, those unseen in earlier batches, and the devices that they add.
-- uses: launches
WITH batched AS (
    SELECT log_date, mid, make_timestamp(epoch_us(arrival_ts) // 5000000 * 5000000) AS batch_start,
           batch_start = min(batch_start) OVER (PARTITION BY log_date, mid) AS unseen
    FROM launches
)
SELECT batch_start, count(*) AS rows_before, count(*) FILTER (unseen) AS rows_after,
       count(DISTINCT (log_date, mid)) FILTER (unseen) AS devices_added
FROM batched
GROUP BY batch_start
