-- A rebuild gives the order table that the streaming job keeps.
-- uses: order_job
SELECT * FROM order_job
