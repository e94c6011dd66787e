-- The units of each SKU sold in each week.
-- uses: sold_goods
SELECT sku, CAST(date_trunc('week', order_date) AS DATE) AS week, sum(units) AS units
FROM sold_goods
WHERE order_date IS NOT NULL
GROUP BY ALL
