-- The reopened subscriptions that a US run ships, with their ledger rows and new counters.
-- uses: subscription_counters, run_counts
SELECT order_id, count(*) AS rows_closed, c.processed_qty, c.remaining_qty
FROM subscription_counters c JOIN ledger USING (order_id)
WHERE action = 'update' AND order_type = 'subscription' AND (SELECT would_run FROM run_counts)
GROUP BY ALL
