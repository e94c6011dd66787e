-- Ledger entries that cannot be right.
-- uses: orders_of_posts, item_rows
WITH flagged AS (
    SELECT order_id, order_type, count(*) AS row_count,
           order_id NOT IN (SELECT order_id FROM orders_of_posts) AS no_order,
           NOT EXISTS (FROM item_rows i WHERE i.order_id = l.order_id AND i.order_type = l.order_type)
               AS no_lines,
           bool_or(invoice_no <> 'WUS-' || order_id) AS wrong_invoice,
           count(DISTINCT processed = 1) = 2 AS mixed_flags,
           order_type <> 'subscription'
           AND count(order_qty) + count(processed_qty) + count(remaining_qty) > 0 AS stray_counters,
           order_type = 'subscription' AND bool_or(coalesce(
               remaining_qty < 0 OR CAST(processed_qty AS BIGINT) + remaining_qty <> order_qty, true
           )) AS bad_counters
    FROM ledger l
    GROUP BY order_id, order_type
)
SELECT * FROM flagged
WHERE no_order OR no_lines OR wrong_invoice OR mixed_flags OR stray_counters OR bad_counters
