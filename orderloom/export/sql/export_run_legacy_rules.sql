-- What a US run by the legacy rules does for each pending order.
-- uses: order_lines_us, adjacent_row_flags, subscription_terms, run_counts
WITH lines AS (
    SELECT l.order_id, invoice_no, status, is_paid(status) AS paid, order_type, warehouse_sku,
           f.payment_flag, needs_packaging,
           order_type = 'subscription'
           AND as_id(variation_id) IN (SELECT post_id FROM subscription_terms)
           AND l.order_id NOT IN (SELECT order_id FROM ledger WHERE order_type = 'subscription')
               AS opens
    FROM order_lines_us l JOIN adjacent_row_flags f USING (order_item_id)
    WHERE (SELECT would_run FROM run_counts)
)
SELECT order_id, invoice_no, status,
       2 * count(*) FILTER (needs_packaging)
       + count(*) FILTER (paid AND warehouse_sku <> 'SHIPPING - FLAT') AS warehouse_rows,
       count(*) FILTER (paid) AS merchant_rows,
       count(*) FILTER (paid AND payment_flag = 'P') AS payment_rows,
       if(order_id = 0, 0, count(*) FILTER (order_type <> 'subscription')
                           + least(count(*) FILTER (opens), 1)) AS ledger_rows_added
FROM lines
GROUP BY order_id, invoice_no, status
