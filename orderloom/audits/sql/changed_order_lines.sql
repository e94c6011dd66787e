-- The present lines of the orders that changed after they were exported.
-- uses: item_rows, order_parties, orders_changed_after_export
SELECT order_item_id, order_id, status, order_type, sku, variation_sku, qty, user_role
FROM item_rows JOIN order_parties USING (order_id)
SEMI JOIN orders_changed_after_export USING (order_id)
