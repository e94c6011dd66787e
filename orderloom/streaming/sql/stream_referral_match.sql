-- The last referral of each order that has ever been paid.
WITH payments AS (
    SELECT order_id, min(changed_at) AS paid_at FROM order_changes WHERE is_paid(new_status) GROUP BY 1
)
SELECT order_id, referral_id, affiliate_id, amount, paid_at
FROM referrals JOIN payments ON order_id = as_id(reference)
WHERE context = 'woocommerce'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY referral_id DESC) = 1
