-- Tax by month, destination and code.
-- uses: order_facts, order_extras
SELECT order_month, ship_country, ship_state, tax_code, currency_code,
       count(*) AS order_count, count(*) - count(o.tax) AS unreadable_tax,
       exact_sum(o.total) AS total, exact_sum(o.tax) AS tax
FROM order_facts o JOIN order_extras USING (order_id)
WHERE paid AND order_date IS NOT NULL
GROUP BY ALL
