-- Pending US payments by day, currency and card brand.
-- uses: order_facts, order_parties, pending_lines
SELECT coalesce(strftime(order_date, '%Y-%m-%d'), 'undated') AS order_day, currency_code,
       coalesce(card_brand, 'Other') AS card_brand,
       count(*) AS payments, count(*) - count(o.total) AS unreadable_totals,
       exact_sum(o.total) AS total, exact_sum(o.tax) AS tax, exact_sum(o.shipping) AS shipping
FROM order_facts o JOIN order_parties USING (order_id)
WHERE paid AND order_id IN (SELECT order_id FROM pending_lines)
GROUP BY 1, 2, 3
