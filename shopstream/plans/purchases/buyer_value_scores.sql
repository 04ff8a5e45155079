-- Every buyer's recency, frequency and spend, each scored from 1 to 5.
-- uses: current_orders
WITH buyers AS (
    SELECT user_id, count(*) AS orders, sum(total_amount) AS spent,
           CAST((SELECT max(create_date) FROM current_orders) AS DATE) - CAST(max(create_date) AS DATE) AS idle
    FROM current_orders
    WHERE user_id <> ''
    GROUP BY user_id
)
SELECT user_id, CAST(idle AS INTEGER) AS recency_days, orders, CAST(spent AS DOUBLE) AS amount,
       CAST(1 + 5 * (rank() OVER (ORDER BY idle DESC) - 1) // count(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM buyers
