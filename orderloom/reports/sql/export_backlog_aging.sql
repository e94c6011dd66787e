-- Pending lines by status, line type and age.
-- uses: pending_lines
SELECT status, order_type,
       CASE WHEN age > 90 THEN '91+' WHEN age > 30 THEN '31-90' WHEN age > 7 THEN '8-30'
            WHEN age <= 7 THEN '0-7' ELSE 'undated' END AS age_band,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       min(order_date) AS oldest_order_date
FROM (SELECT *, DATE '2025-01-01' - CAST(order_date AS DATE) AS age FROM pending_lines)
GROUP BY ALL
