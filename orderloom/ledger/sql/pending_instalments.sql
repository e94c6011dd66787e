-- The terms of each paid order's pending subscription lines, in order.
-- uses: pending_lines, subscription_terms
SELECT order_id, count(*) AS line_count,
       list([months, bonus] ORDER BY order_item_id) FILTER (months IS NOT NULL) AS instalments
FROM pending_lines
LEFT JOIN subscription_terms ON post_id = as_id(variation_id)
WHERE order_type = 'subscription' AND is_paid(status) AND order_id <> 0
GROUP BY order_id
