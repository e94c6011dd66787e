-- The wide row of each order that has any attribute row.
-- uses: order_attributes
SELECT * FROM order_attributes WHERE order_id IN (SELECT post_id FROM postmeta)
