-- Active and new devices for every combination of system, channel and area.
-- uses: active_devices
WITH labelled AS (
    SELECT report_date, first_date, coalesce(nullif(COLUMNS('^(os|ch|area)$'), ''), 'unknown') FROM active_devices
)
SELECT report_date, os, ch, area, count(*) AS devices, count(*) FILTER (report_date = first_date) AS new_devices
FROM labelled
GROUP BY report_date, CUBE (os, ch, area)
