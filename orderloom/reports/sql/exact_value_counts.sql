-- The exact number of key/value rows of every product, customer and post.
WITH items (kind, item) AS (
    SELECT 'product', meta_value FROM order_itemmeta WHERE meta_key = '_product_id'
    UNION ALL
    SELECT 'customer', meta_value FROM postmeta WHERE meta_key = '_customer_user'
    UNION ALL
    SELECT 'post', CAST(post_id AS VARCHAR) FROM postmeta
)
SELECT kind, item, count(*) AS row_count, sum(count(*)) OVER (PARTITION BY kind) AS population
FROM items
WHERE item IS NOT NULL
GROUP BY kind, item
