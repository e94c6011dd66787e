-- The instalments still owed on paid orders.
-- uses: subscription_states, orders_of_posts
WITH owed AS (
    SELECT order_id, processed_date,
           CAST(processed_qty + unnest(generate_series(1, remaining_qty)) AS INTEGER) AS instalment_no
    FROM subscription_states JOIN orders_of_posts USING (order_id)
    WHERE remaining_qty > 0 AND is_paid(status)
)
SELECT order_id, instalment_no,
       CAST(processed_date + to_months(instalment_no - 1) AS DATE) AS due_date,
       due_date < DATE '2025-01-01' AS overdue
FROM owed
