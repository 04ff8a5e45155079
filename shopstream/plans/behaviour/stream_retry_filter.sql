-- The posts that are no retries, with the retries that follow each.
WITH gaps AS (
    SELECT *, epoch_us(arrival_ts) AS us, us - lag(us) OVER (PARTITION BY payload ORDER BY us, seq) AS gap
    FROM raw_logs
    WHERE payload IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (gap > 10000000) OVER (PARTITION BY payload ORDER BY us, seq) AS burst FROM gaps)
SELECT first(seq ORDER BY us, seq) AS seq, make_timestamp(min(us)) AS arrival_ts, count(*) - 1 AS retries
FROM numbered
GROUP BY payload, burst
