-- The order headers after each order's latest status change.
-- uses: orders_of_posts
WITH latest AS (
    SELECT * FROM order_changes
    WHERE new_status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT order_id, order_date, coalesce(new_status, o.status) AS status, changed_at AS status_at,
       if(new_status <> o.status, 'update', 'keep') AS action
FROM orders_of_posts o LEFT JOIN latest USING (order_id)
UNION ALL
SELECT order_id, NULL, new_status, changed_at, 'insert'
FROM latest
WHERE order_id NOT IN (SELECT id FROM posts)
