-- The whole ledger after a US run.
-- uses: recorded_ledger, run_counts
SELECT * FROM recorded_ledger WHERE (SELECT would_run FROM run_counts)
UNION ALL
SELECT * FROM ledger WHERE NOT (SELECT would_run FROM run_counts)
