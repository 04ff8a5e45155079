-- Every window that breaks the coupon rule, with its number of accounts.
-- uses: abusive_windows
SELECT mid, make_timestamp(end_ms * 1000) AS window_end, len(uids) AS accounts FROM abusive_windows
