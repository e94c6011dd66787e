-- Paid orders that follow a like one within ten minutes.
-- uses: order_facts
WITH compared AS (
    SELECT order_id, total, lag(order_id) OVER alike AS previous_order_id,
           epoch_us(order_date) - epoch_us(lag(order_date) OVER alike) AS gap
    FROM order_facts
    WHERE paid AND order_date IS NOT NULL AND buyer_email IS NOT NULL AND total IS NOT NULL
    WINDOW alike AS (PARTITION BY buyer_email, currency_code, total ORDER BY order_date, order_id)
)
SELECT order_id, previous_order_id, gap // 1000000 AS gap_seconds, total
FROM compared
WHERE gap <= 600 * 1000000
