-- Whether each order from July 2024 on failed, where that is known.
-- uses: order_facts
SELECT order_id,
       CASE WHEN status IN ('wc-failed', 'wc-cancelled') THEN 1
            WHEN paid OR status = 'wc-refunded' THEN 0 END AS label
FROM order_facts
WHERE order_date >= TIMESTAMP '2024-07-01'
