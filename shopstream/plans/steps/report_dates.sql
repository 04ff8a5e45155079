-- Each day's revenue beside that of the day before.
-- uses: revenue_total
SELECT today.*, today.report_date - 1 AS previous_date, earlier.order_amount AS previous_order_amount
FROM revenue_total AS today LEFT JOIN revenue_total AS earlier ON earlier.report_date = today.report_date - 1
