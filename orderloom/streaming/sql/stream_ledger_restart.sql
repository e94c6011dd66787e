-- The ledger once all announced orders are recorded.
-- uses: recorded_ledger
SELECT * FROM recorded_ledger SEMI JOIN order_changes USING (order_id)
UNION ALL
SELECT * FROM ledger ANTI JOIN order_changes USING (order_id)
