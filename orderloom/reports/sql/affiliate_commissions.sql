-- Commission per affiliate and month, from each order's last referral.
-- uses: order_facts
WITH counting AS (
    SELECT affiliate_id, order_month, currency_code, total, as_number(amount) AS owed,
           count(*) OVER (PARTITION BY order_id) - 1 AS earlier
    FROM referrals JOIN order_facts ON order_id = as_id(reference)
    WHERE context = 'woocommerce' AND paid AND order_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY referral_id DESC) = 1
)
SELECT affiliate_id, order_month, currency_code, count(*) AS order_count,
       exact_sum(owed) AS commission, exact_sum(total) AS order_value,
       CAST(sum(earlier) AS BIGINT) AS superseded
FROM counting
GROUP BY ALL
