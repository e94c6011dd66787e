-- Every product and shipping item with its header, attributes, SKUs and line type.
-- uses: orders_of_posts, first_post_values
WITH firsts AS (
    SELECT * FROM order_itemmeta
    QUALIFY row_number() OVER (PARTITION BY order_item_id, meta_key ORDER BY meta_id) = 1
), wide AS (
    SELECT i.order_item_id, o.order_id, order_date, status, order_item_type,
           order_item_name AS item_name,
           max(meta_value) FILTER (meta_key = '_product_id') AS product_id,
           max(meta_value) FILTER (meta_key = '_variation_id') AS variation_id,
           max(meta_value) FILTER (meta_key = '_qty') AS qty,
           max(meta_value) FILTER (meta_key = '_line_subtotal') AS line_subtotal,
           max(meta_value) FILTER (meta_key = '_line_subtotal_tax') AS line_subtotal_tax,
           max(meta_value) FILTER (meta_key = '_line_total') AS line_total,
           max(meta_value) FILTER (meta_key = '_line_tax') AS line_tax,
           max(meta_value) FILTER (meta_key = 'cost') AS cost
    FROM order_items i
    LEFT JOIN orders_of_posts o ON o.order_id = i.order_id
    LEFT JOIN firsts m ON m.order_item_id = i.order_item_id
    WHERE order_item_type IN ('line_item', 'shipping')
    GROUP BY ALL
), skus AS (
    SELECT post_id, meta_value FROM first_post_values WHERE meta_key = '_sku'
)
SELECT wide.*,
       CASE WHEN order_id IS NOT NULL THEN p.meta_value END AS sku,
       CASE WHEN order_id IS NOT NULL THEN v.meta_value END AS variation_sku,
       CASE WHEN order_item_type = 'shipping' THEN 'shipping'
            WHEN contains(sku, '-sub') THEN 'subscription'
            ELSE 'regular' END AS order_type
FROM wide
LEFT JOIN skus p ON p.post_id = as_id(product_id)
LEFT JOIN skus v ON v.post_id = as_id(variation_id)
