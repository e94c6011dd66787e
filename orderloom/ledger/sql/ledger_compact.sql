-- The ledger as one row per order and line type.
-- uses: subscription_states
WITH merged AS (
    SELECT order_id, order_type,
           first(invoice_no ORDER BY processed_date, invoice_no) AS invoice_no,
           max(if(processed = 1, 1, 0)) AS processed,
           min(processed_date) AS processed_date, count(*) AS source_rows
    FROM ledger
    GROUP BY order_id, order_type
)
SELECT m.* EXCLUDE (source_rows), order_qty, processed_qty, remaining_qty, source_rows
FROM merged m
LEFT JOIN subscription_states s ON s.order_id = m.order_id AND s.order_type = m.order_type
