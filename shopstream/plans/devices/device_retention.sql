-- Of each day's and channel's new devices, those active some days later.
-- uses: active_devices
WITH cohorts AS (
    SELECT mid, first_date AS cohort_date, coalesce(nullif(ch, ''), 'unknown') AS channel,
           count(*) OVER (PARTITION BY cohort_date, channel) AS cohort_size
    FROM active_devices
    WHERE report_date = first_date
)
SELECT cohort_date, channel AS ch, CAST(report_date - cohort_date AS INTEGER) AS day_offset, cohort_size,
       count(*) AS retained, retained / cohort_size AS rate
FROM cohorts JOIN active_devices USING (mid)
GROUP BY cohort_date, channel, day_offset, cohort_size
