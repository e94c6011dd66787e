-- The orders that a second run on unchanged tables sends again, with their final counters.
-- uses: pending_lines, pending_instalments, subscription_states
WITH reopened AS (
    SELECT order_id, line_count, counters, instalments || instalments AS twice
    FROM pending_instalments JOIN subscription_states USING (order_id)
), folded AS (
    SELECT *, after_instalments(counters, twice) AS final FROM reopened
)
SELECT order_id, line_count AS merchant_rows, CAST(1 AS BIGINT) AS payment_rows,
       final[2] AS processed_qty, final[3] AS remaining_qty
FROM folded
WHERE (SELECT sum(line_count) FROM reopened)
      + (SELECT count(*) FROM pending_lines WHERE NOT is_paid(status) OR order_id = 0) >= 2
