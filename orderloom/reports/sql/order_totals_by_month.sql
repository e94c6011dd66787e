-- All order totals per month, channel and currency.
-- uses: order_facts
SELECT order_month, channel, currency_code, list(total) AS totals
FROM order_facts
WHERE paid AND order_date IS NOT NULL AND total IS NOT NULL
GROUP BY ALL
