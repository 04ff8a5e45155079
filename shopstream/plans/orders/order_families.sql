-- Each order's root, depth and family totals, found by walking down from the roots.
-- uses: current_orders
WITH RECURSIVE tree AS (
    SELECT id, id AS root_id, 0 AS depth, total_amount
    FROM current_orders AS o
    WHERE NOT EXISTS (SELECT 1 FROM current_orders AS parent WHERE parent.id = o.parent_order_id)
    UNION ALL
    SELECT o.id, tree.root_id, tree.depth + 1, o.total_amount
    FROM tree JOIN current_orders AS o ON o.parent_order_id = tree.id
),
families AS (
    SELECT root_id, count(*) AS family_orders, CAST(sum(total_amount) AS DOUBLE) AS family_amount FROM tree GROUP BY ALL
)
SELECT id, root_id, depth, family_orders, family_amount
FROM current_orders LEFT JOIN tree USING (id) LEFT JOIN families USING (root_id)
