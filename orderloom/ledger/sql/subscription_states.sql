-- The ledger row that holds each order's subscription state.
SELECT *, [order_qty, processed_qty, remaining_qty] AS counters
FROM ledger
WHERE order_type = 'subscription'
  AND order_qty IS NOT NULL AND processed_qty IS NOT NULL AND remaining_qty IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY processed_date DESC, processed_qty DESC, remaining_qty DESC, order_qty DESC
) = 1
