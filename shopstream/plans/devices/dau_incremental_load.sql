-- Active devices after two loads, of which the first wins.
-- uses: launches
SELECT log_date, mid, uid, ts, log_hour,
       if(epoch_us(arrival_ts) < epoch_us(TIMESTAMP '2024-01-15 12:00:00'), 1, 2) AS load_no
FROM launches
QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY load_no, ts, seq) = 1
