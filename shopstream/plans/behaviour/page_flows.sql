-- Each day's moves from page to next page.
-- uses: actions
SELECT report_date, pgid, npgid, count(DISTINCT seq) AS moves, count(DISTINCT mid) AS devices,
       moves / sum(moves) OVER (PARTITION BY report_date, pgid) AS fraction
FROM actions
WHERE pgid <> '' AND npgid <> ''
GROUP BY report_date, pgid, npgid
