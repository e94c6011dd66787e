-- The orders with an overdue instalment, and the ledger rows that reopening them resets.
-- uses: subscription_schedule
SELECT order_id, min(instalment_no) AS instalment_no, min(due_date) AS due_date,
       count(*) AS instalments_overdue,
       (SELECT count(*) FROM ledger l
        WHERE l.order_id = s.order_id AND order_type = 'subscription' AND processed = 1) AS rows_reset
FROM subscription_schedule s
WHERE overdue
GROUP BY order_id
