-- The second load's launches of devices that the first has not counted for their day.
-- uses: launches
WITH loads AS (SELECT *, epoch_us(arrival_ts) < epoch_us(TIMESTAMP '2024-01-15 12:00:00') AS early FROM launches)
SELECT seq, log_date, mid, ts FROM loads QUALIFY NOT bool_or(early) OVER (PARTITION BY log_date, mid)
