-- Each hour's orders and revenue.
-- uses: stream_revenue_hourly
SELECT * EXCLUDE (running_amount) FROM stream_revenue_hourly
