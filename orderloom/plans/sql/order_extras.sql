-- Each order's first tax item, and its last coupon, shipping item and referral.
-- uses: orders_of_posts
WITH picks AS (
    SELECT order_id,
           arg_min(order_item_name, order_item_id) FILTER (order_item_type = 'tax') AS tax_label,
           arg_max(order_item_name, order_item_id) FILTER (order_item_type = 'coupon') AS coupon,
           max(order_item_id) FILTER (order_item_type = 'shipping') AS shipping_item_id,
           arg_max(order_item_name, order_item_id) FILTER (order_item_type = 'shipping') AS shipping_code
    FROM order_items
    GROUP BY order_id
), costs AS (
    SELECT * FROM order_itemmeta
    WHERE meta_key = 'cost'
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY meta_id DESC) = 1
), commissions AS (
    SELECT as_id(reference) AS order_id, arg_max(amount, referral_id) AS amount
    FROM referrals
    WHERE context = 'woocommerce'
    GROUP BY 1
)
SELECT order_id, tax_label,
       coalesce(split_part(tax_label, '-', 3), '') AS tax_code,
       coalesce(coupon, '') AS coupon_code,
       shipping_item_id, shipping_code,
       CASE WHEN meta_id IS NULL THEN '0' ELSE meta_value END AS shipping_cost,
       coalesce(amount, '') AS affiliate_amount
FROM orders_of_posts
LEFT JOIN picks USING (order_id)
LEFT JOIN commissions USING (order_id)
LEFT JOIN costs ON costs.order_item_id = shipping_item_id
