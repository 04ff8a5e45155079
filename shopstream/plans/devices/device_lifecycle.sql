-- Each day's new, continuing, revived and lapsed devices, and three-day streaks.
-- uses: active_devices
SELECT today.report_date,
       count(*) FILTER (today.report_date = today.first_date) AS new_devices,
       count(day_before.mid) AS continuing,
       count(*) - new_devices - continuing AS revived,
       (SELECT count(*) FROM active_devices WHERE report_date = today.report_date - 1) - continuing AS lapsed,
       count(*) FILTER (day_before.mid = two_days_before.mid) AS streak_3
FROM active_devices AS today
LEFT JOIN active_devices AS day_before
    ON day_before.mid = today.mid AND day_before.report_date = today.report_date - 1
LEFT JOIN active_devices AS two_days_before
    ON two_days_before.mid = today.mid AND two_days_before.report_date = today.report_date - 2
GROUP BY today.report_date
