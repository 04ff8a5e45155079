-- Devices per app version, those that switched to it, and its share.
-- uses: active_devices
WITH labelled AS (
    SELECT report_date, mid, coalesce(nullif(COLUMNS('^(appid|vs)$'), ''), 'unknown') FROM active_devices
),
compared AS (
    SELECT *, vs <> lag(vs) OVER (PARTITION BY mid ORDER BY report_date) AS switches,
           count(*) OVER (PARTITION BY report_date, appid) AS app_devices
    FROM labelled
)
SELECT report_date, appid, vs, count(*) AS devices, count(*) FILTER (switches) AS switched,
       floor(devices * 1000 / app_devices + 0.5) / 10 AS share
FROM compared
GROUP BY report_date, appid, vs, app_devices
