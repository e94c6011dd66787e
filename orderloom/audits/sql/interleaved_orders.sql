-- The paid pending orders that the legacy boundary rule opens more than once.
-- uses: adjacent_row_flags, orders_of_posts
SELECT order_id,
       count(*) FILTER (payment_flag = 'P') - 1 AS extra_payments,
       greatest(count(*) FILTER (shows_affiliate) - 1, 0) AS extra_affiliate_lines,
       greatest(count(*) FILTER (needs_packaging) - 1, 0) AS extra_packaging
FROM adjacent_row_flags JOIN orders_of_posts USING (order_id)
WHERE is_paid(status)
GROUP BY order_id
HAVING extra_payments > 0
