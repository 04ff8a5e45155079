-- Distinct devices of the last 1, 7 and 30 days.
-- uses: active_devices
SELECT days.report_date,
       count(DISTINCT mid) FILTER (seen.report_date = days.report_date) AS dau,
       count(DISTINCT mid) FILTER (seen.report_date > days.report_date - 7) AS wau,
       count(DISTINCT mid) AS mau, dau / mau AS stickiness
FROM (SELECT DISTINCT report_date FROM active_devices) AS days
JOIN active_devices AS seen ON seen.report_date BETWEEN days.report_date - 29 AND days.report_date
GROUP BY days.report_date
