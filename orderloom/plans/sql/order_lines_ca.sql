-- The Canadian store's pending lines, which differ only in invoice number and item codes.
-- uses: order_lines_us, priced_lines
SELECT l.* REPLACE ('WCA-' || l.order_id AS invoice_no, model_ca AS model,
                    warehouse_sku_ca AS warehouse_sku)
FROM order_lines_us l
JOIN priced_lines p ON p.order_item_id = l.order_item_id
