-- Accepted order messages with their date and hour.
-- uses: order_messages
SELECT seq, id, create_time, create_date, create_hour FROM order_messages
