-- Each order's counters after its pending subscription lines.
-- uses: pending_instalments, subscription_states
WITH folded AS (
    SELECT order_id, counters, after_instalments(counters, instalments) AS final
    FROM pending_instalments LEFT JOIN subscription_states USING (order_id)
)
SELECT order_id, if(counters IS NULL, 'insert', 'update') AS action,
       final[1] AS order_qty, final[2] AS processed_qty, final[3] AS remaining_qty
FROM folded
