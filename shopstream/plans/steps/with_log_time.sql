-- Accepted launches with their date and hour at UTC+8.
-- uses: launches
SELECT seq, mid, ts, strftime(wall_clock, '%Y-%m-%d') AS log_date, strftime(wall_clock, '%H') AS log_hour
FROM (SELECT seq, mid, ts, make_timestamp(ts * 1000) + INTERVAL 8 HOUR AS wall_clock FROM launches)
