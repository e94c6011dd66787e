-- The posts that are orders.
SELECT id AS order_id, post_date AS order_date, post_status AS status
FROM posts
WHERE post_type = 'shop_order'
