-- Recency, frequency and spend of the accounts that paid in US dollars before 2025.
-- uses: order_facts
SELECT customer_id, DATE '2025-01-01' - CAST(max(order_date) AS DATE) AS recency_days,
       count(*) AS order_count, sum(total) AS spend
FROM order_facts
WHERE paid AND order_date < TIMESTAMP '2025-01-01' AND customer_id IS NOT NULL
  AND currency_code = 'USD' AND total > 0
GROUP BY customer_id
