-- Orders whose shipping lines in the feeds do not add up to what their shipping items cost.
-- uses: priced_lines, item_rows
WITH charges AS (
    SELECT p.order_id, as_number(amount) AS printed, as_number(cost) AS own
    FROM priced_lines p JOIN item_rows USING (order_item_id)
    WHERE order_item_type = 'shipping'
)
SELECT order_id, count(*) AS shipping_items, exact_sum(own) AS stored_amount,
       exact_sum(printed) AS feed_amount
FROM charges
GROUP BY order_id
HAVING feed_amount <> stored_amount
