-- The active device table.
-- uses: active_devices
SELECT log_date, mid, uid, appid, area, os, ch, log_type, vs, log_hour, ts FROM active_devices
