-- Coupon claims, and those followed by an order of the item within 24 hours.
-- uses: actions, ordered_lines
WITH claimed AS (
    SELECT report_date, itemid, uid, min(ts) // 1000 * 1000 AS claimed_at
    FROM actions
    WHERE evid = 'coupon' AND uid <> '' AND itemid <> ''
    GROUP BY ALL
),
judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM ordered_lines
        WHERE user_id = uid AND sku_id = itemid AND ordered_at BETWEEN claimed_at AND claimed_at + 86400000
    ) AS converts
    FROM claimed
)
SELECT report_date, itemid, count(*) AS claims, count(*) FILTER (converts) AS converted, converted / claims AS rate
FROM judged
GROUP BY report_date, itemid
