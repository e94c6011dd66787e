-- Returning customers by first month.
-- uses: order_facts
WITH cohorts AS (
    SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM order_facts
    WHERE paid AND order_date IS NOT NULL AND customer_id IS NOT NULL
), cells AS (
    SELECT channel, cohort_month,
           CAST(date_diff('month', cohort_month, order_month) AS INTEGER) AS months_since,
           count(DISTINCT customer_id) AS customers, count(*) AS order_count
    FROM cohorts
    GROUP BY ALL
)
SELECT c.*, opening.customers AS cohort_size, c.customers / opening.customers AS retention
FROM cells c JOIN cells opening USING (channel, cohort_month)
WHERE opening.months_since = 0
