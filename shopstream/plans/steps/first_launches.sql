-- Each device's first posted launch of each day.
-- uses: parse_startups
SELECT log_date, mid, uid, appid, area, os, ch, log_type, vs, log_hour, ts, seq
FROM parse_startups
QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, seq) = 1
