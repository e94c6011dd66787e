-- The US feeds of all paid orders, by month.
-- uses: line_facts
WITH per_order AS (
    SELECT coalesce(strftime(order_date, '%Y-%m'), 'undated') AS period,
           count(*) FILTER (sku IS DISTINCT FROM 'SHIPPING - FLAT') + if(channel = 'retail', 2, 0)
               AS warehouse,
           count(*) AS merchant, 1 AS payments
    FROM line_facts
    WHERE paid
    GROUP BY order_id, order_date, channel
)
SELECT period, feed, CAST(sum(size) AS BIGINT) AS records, count(*) FILTER (size > 0) AS invoices
FROM per_order UNPIVOT (size FOR feed IN (warehouse, merchant, payments))
GROUP BY ALL
