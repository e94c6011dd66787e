-- For both stores, what a run does for each pending order.
-- uses: order_feed_rows, recorded_ledger, run_counts
SELECT *,
       (SELECT count(*) FROM recorded_ledger r WHERE r.order_id = o.order_id)
       - (SELECT count(*) FROM ledger l WHERE l.order_id = o.order_id) AS ledger_rows_added
FROM order_feed_rows o
WHERE (SELECT would_run FROM run_counts)
