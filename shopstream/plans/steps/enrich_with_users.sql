-- Each sale's buyer as the account is now.
-- uses: sale_backfill
SELECT order_detail_id, user_id, user_gender, user_age, user_level FROM sale_backfill
