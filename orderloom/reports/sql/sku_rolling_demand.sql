-- Daily units per SKU with trailing totals.
-- uses: sold_goods
WITH daily AS (
    SELECT sku, CAST(order_date AS DATE) AS order_day, exact_sum(g.units) AS units
    FROM sold_goods g
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       CAST(sum(units) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING) AS DECIMAL(28, 4)) AS units_7d,
       CAST(sum(units) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING) AS DECIMAL(28, 4)) AS units_28d
FROM daily
WINDOW by_day AS (PARTITION BY sku ORDER BY order_day)
