-- The exact orders and distinct buyers per channel and month, year and all time.
-- uses: order_facts
WITH periods AS (
    SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'ALL']) AS period
    FROM order_facts
    WHERE paid AND order_date IS NOT NULL AND buyer_email IS NOT NULL
)
SELECT channel, period, count(*) AS order_count, count(DISTINCT buyer_email) AS buyers
FROM periods
GROUP BY ALL
