-- Paid revenue per currency, with subtotals.
-- uses: line_facts
SELECT currency_code, coalesce(label, 'ALL') AS period, coalesce(l.channel, 'ALL') AS channel,
       coalesce(l.order_type, 'ALL') AS order_type,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       exact_sum(l.amount) AS amount, exact_sum(l.tax) AS tax
FROM (SELECT *, coalesce(strftime(order_date, '%Y-%m'), 'undated') AS label FROM line_facts) l
WHERE paid
GROUP BY currency_code, ROLLUP (label, l.channel, l.order_type)
