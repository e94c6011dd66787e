-- Orders, buyers, discount and revenue per coupon.
-- uses: order_facts, order_extras, item_rows
WITH discounts AS (
    SELECT order_id, sum(as_number(line_subtotal) - as_number(line_total)) AS given
    FROM item_rows
    WHERE order_item_type = 'line_item'
    GROUP BY order_id
)
SELECT lower(trim(e.coupon_code, ' ')) AS coupon_code, currency_code, count(*) AS order_count,
       count(DISTINCT buyer_email) AS buyers, exact_sum(given) AS discount, exact_sum(o.total) AS total
FROM order_facts o JOIN order_extras e USING (order_id) LEFT JOIN discounts USING (order_id)
WHERE paid AND trim(e.coupon_code, ' ') <> ''
GROUP BY 1, 2
