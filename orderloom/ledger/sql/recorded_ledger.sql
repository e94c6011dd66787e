-- The ledger with all paid pending lines recorded, however few they are.
-- uses: pending_lines, subscription_counters
SELECT l.* REPLACE (coalesce(c.processed_qty, l.processed_qty) AS processed_qty,
                    coalesce(c.remaining_qty, l.remaining_qty) AS remaining_qty)
FROM ledger l
LEFT JOIN subscription_counters c
    ON c.order_id = l.order_id AND c.action = 'update' AND l.order_type = 'subscription'
   AND l.order_qty IS NOT NULL AND l.processed_qty IS NOT NULL AND l.remaining_qty IS NOT NULL
UNION ALL
SELECT DISTINCT order_id, 'WUS-' || order_id, 1, TIMESTAMP '2025-01-01 06:00:00', order_type,
       NULL, NULL, NULL
FROM pending_lines
WHERE order_type <> 'subscription' AND is_paid(status) AND order_id <> 0
UNION ALL
SELECT order_id, 'WUS-' || order_id, 1, TIMESTAMP '2025-01-01 06:00:00', 'subscription',
       order_qty, processed_qty, remaining_qty
FROM subscription_counters
WHERE action = 'insert'
