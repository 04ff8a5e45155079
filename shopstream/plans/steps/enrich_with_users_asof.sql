-- Each sale's buyer as the account was when the sale was complete.
-- uses: sale_job
SELECT order_detail_id, user_id, user_gender, user_age, user_level FROM sale_job
