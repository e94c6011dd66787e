-- The feed records of each announced order that is paid and pending.
-- uses: order_feed_rows
SELECT order_id, invoice_no, warehouse_rows, merchant_rows, payment_rows
FROM order_feed_rows SEMI JOIN order_changes USING (order_id)
WHERE store = 'US' AND is_paid(status)
