-- Every device's first and latest launch.
-- uses: launches
SELECT mid, min(report_date) AS first_date, min(ts) AS first_ts, first(ch ORDER BY ts, seq) AS first_ch,
       first(area ORDER BY ts, seq) AS first_area, max(ts) AS last_ts, last(vs ORDER BY ts, seq) AS last_vs
FROM launches
GROUP BY mid
