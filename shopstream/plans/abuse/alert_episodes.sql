-- Runs of a device's alerts in consecutive minutes.
-- uses: coupon_alerts
WITH runs AS (SELECT *, ts // 60000 - row_number() OVER (PARTITION BY mid ORDER BY ts) AS run FROM coupon_alerts)
SELECT mid, CAST(row_number() OVER (PARTITION BY mid ORDER BY run) AS INTEGER) AS episode_no, min(ts) AS first_ts,
       max(ts) AS last_ts, count(*) AS alerts, len(list_distinct(flatten(list(uids)))) AS accounts,
       len(list_distinct(flatten(list(item_ids)))) AS items
FROM runs
GROUP BY mid, run
