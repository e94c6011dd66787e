-- Source rows with a broken link.
-- uses: orders_of_posts
SELECT 'posts' AS table_name, order_id AS row_id, 'no_date' AS rule
FROM orders_of_posts WHERE order_date IS NULL
UNION ALL
SELECT 'posts', order_id, 'no_lines' FROM orders_of_posts
WHERE order_id NOT IN (
    SELECT order_id FROM order_items WHERE order_item_type IN ('line_item', 'shipping')
)
UNION ALL
SELECT 'order_items', order_item_id, if(id IS NULL, 'no_post', 'not_an_order')
FROM order_items LEFT JOIN posts ON id = order_id
WHERE post_type IS DISTINCT FROM 'shop_order'
UNION ALL
SELECT 'postmeta', meta_id, 'no_post' FROM postmeta WHERE post_id NOT IN (SELECT id FROM posts)
UNION ALL
SELECT 'order_itemmeta', meta_id, 'no_item'
FROM order_itemmeta ANTI JOIN order_items USING (order_item_id)
UNION ALL
SELECT 'referrals', referral_id, if(as_id(reference) IS NULL, 'bad_reference', 'no_order')
FROM referrals LEFT JOIN orders_of_posts ON order_id = as_id(reference)
WHERE context = 'woocommerce' AND order_id IS NULL
