-- Each device's first launch of each day, and the first day on which the device was ever active.
-- uses: launches
SELECT *, min(report_date) OVER (PARTITION BY mid) AS first_date
FROM launches
QUALIFY row_number() OVER (PARTITION BY report_date, mid ORDER BY ts, seq) = 1
