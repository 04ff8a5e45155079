-- Revenue by the channel of the buyer's latest launch in the 24 hours up to the order.
-- uses: launches, current_orders
WITH credited AS (
    SELECT create_date, user_id, total_amount, if(mid IS NULL, 'none', coalesce(nullif(ch, ''), 'unknown')) AS channel
    FROM current_orders
    LEFT JOIN launches ON uid = user_id AND uid <> '' AND ts BETWEEN epoch_ms(created) - 86400000 AND epoch_ms(created)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, launches.seq DESC) = 1
)
SELECT create_date, channel, count(*) AS orders, count(DISTINCT nullif(user_id, '')) AS buyers,
       CAST(sum(total_amount) AS DOUBLE) AS order_amount
FROM credited
GROUP BY ALL
