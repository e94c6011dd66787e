-- What an export would find.
-- uses: item_rows, pending_lines
WITH found AS (
    SELECT count(*) AS records_found, count(*) - count(order_id) AS orphan_lines FROM item_rows
), pending AS (
    SELECT count(*) AS lines_pending, count(DISTINCT order_id) AS orders_pending,
           count(*) FILTER (is_paid(status)) AS lines_paid
    FROM pending_lines
)
SELECT found.*, records_found - orphan_lines - lines_pending AS lines_recorded,
       pending.*, lines_pending >= 2 AS would_run
FROM found POSITIONAL JOIN pending
