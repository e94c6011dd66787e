-- The lines that no processed ledger row hides.
-- uses: item_rows
SELECT order_item_id, order_id, order_date, status, order_type, variation_id,
       CASE WHEN order_item_id = min(order_item_id) OVER (PARTITION BY order_id)
            THEN 'P' ELSE 'NP' END AS payment_flag
FROM item_rows i
WHERE order_id IS NOT NULL AND NOT EXISTS (
    FROM ledger l WHERE l.processed = 1 AND l.order_id = i.order_id AND l.order_type = i.order_type
)
