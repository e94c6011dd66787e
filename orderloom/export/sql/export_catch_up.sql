-- Per order, the paid lines that were recorded but never sent, and the records that they make.
-- uses: item_rows, pending_lines, priced_lines, order_parties, orders_recorded_unpaid
WITH recorded AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_type ORDER BY order_item_id) AS place
    FROM item_rows ANTI JOIN pending_lines USING (order_item_id)
    ANTI JOIN (FROM ledger WHERE processed_date >= '2025-01-01 06:00:00') USING (order_id, order_type)
    WHERE is_paid(status)
), judged AS (
    SELECT order_item_id,
           EXISTS (
               FROM ledger l JOIN orders_recorded_unpaid USING (order_id)
               WHERE l.order_id = r.order_id AND l.order_type = r.order_type AND processed = 1
                 AND (paid_at IS NULL OR processed_date < paid_at)
           ) AS unpaid,
           order_type <> 'subscription' AND place > (
               SELECT count(*) FROM ledger l
               WHERE l.order_id = r.order_id AND l.order_type = r.order_type
           ) AS late
    FROM recorded r
)
SELECT order_id, count(*) FILTER (unpaid) AS unpaid_lines, count(*) FILTER (NOT unpaid) AS late_lines,
       count(*) FILTER (warehouse_sku_us <> 'SHIPPING - FLAT')
       + if(user_role = 'wholesale_subscriber', 0, 2) AS warehouse_rows,
       count(*) AS merchant_rows, least(count(*) FILTER (unpaid), 1) AS payment_rows
FROM judged JOIN priced_lines USING (order_item_id) JOIN order_parties USING (order_id)
WHERE unpaid OR late
GROUP BY order_id, user_role
