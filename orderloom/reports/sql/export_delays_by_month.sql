-- All delays in seconds from an order to its first export, per month and line type.
-- uses: orders_of_posts
WITH exports AS (
    SELECT order_id, order_type, min(processed_date) AS exported_at
    FROM ledger
    WHERE processed = 1
    GROUP BY ALL
)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, order_type,
       list(floor((epoch_us(exported_at) - epoch_us(order_date)) * 0.000001)) AS delays
FROM exports JOIN orders_of_posts USING (order_id)
WHERE order_date IS NOT NULL
GROUP BY ALL
