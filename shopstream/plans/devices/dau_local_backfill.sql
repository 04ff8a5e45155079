-- The active device table with days and hours at UTC+8.
-- uses: launches
WITH shifted AS (SELECT *, make_timestamp(ts * 1000) + INTERVAL 8 HOUR AS wall_clock FROM launches)
SELECT strftime(wall_clock, '%Y-%m-%d') AS log_date, mid, uid, appid, area, os, ch, log_type, vs,
       strftime(wall_clock, '%H') AS log_hour, ts
FROM shifted
QUALIFY row_number() OVER (PARTITION BY CAST(wall_clock AS DATE), mid ORDER BY ts, seq) = 1
