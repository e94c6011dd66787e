-- Each order's stored total against its lines and tax.
-- uses: order_facts, line_facts
WITH amounts AS (
    SELECT o.order_id, total, o.tax,
           if(order_type = 'shipping', NULL, amount) AS of_goods,
           if(order_type = 'shipping', amount, NULL) AS of_shipping
    FROM order_facts o LEFT JOIN line_facts l ON l.order_id = o.order_id
)
SELECT order_id, total, tax,
       exact_sum(of_goods) AS goods_amount, exact_sum(of_shipping) AS shipping_amount,
       CAST(total - goods_amount - shipping_amount - coalesce(tax, 0) AS DECIMAL(28, 4)) AS difference,
       CASE WHEN total IS NULL THEN 'unreadable'
            WHEN difference BETWEEN -0.01 AND 0.01 THEN 'ok'
            ELSE 'mismatch' END AS verdict
FROM amounts
GROUP BY order_id, total, tax
