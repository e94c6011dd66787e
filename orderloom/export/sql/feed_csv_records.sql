-- The US feeds as CSV records, in file order.
-- uses: warehouse_feed_us, merchant_feed_us, payments_feed_us
WITH records AS (
    SELECT 'warehouse' AS feed, order_item_id, slot,
           list_value(*COLUMNS(* EXCLUDE (order_item_id, slot))) AS fields
    FROM warehouse_feed_us
    UNION ALL
    SELECT 'merchant', order_item_id, 0, list_value(*COLUMNS(* EXCLUDE (order_item_id)))
    FROM merchant_feed_us
    UNION ALL
    SELECT 'payments', order_item_id, 0, list_value(*COLUMNS(* EXCLUDE (order_item_id)))
    FROM payments_feed_us
)
SELECT feed, row_number() OVER (PARTITION BY feed ORDER BY order_item_id, slot) AS position,
       array_to_string(['"' || replace(field, '"', '""') || '"' FOR field IN fields], ',') AS record
FROM records
