-- One typed row per order line.
-- uses: priced_lines, item_rows, order_facts
SELECT p.order_item_id, o.order_id, o.order_date, order_month, paid, customer_id, channel,
       currency_code, order_type,
       nullif(warehouse_sku_us, '') AS sku,
       warehouse_sku_us NOT IN ('', 'SHIPPING - FLAT') AS goods,
       as_number(quantity) AS units,
       if(order_type = 'shipping', as_number(cost), as_number(p.amount)) AS amount,
       as_number(item_tax) AS tax
FROM priced_lines p
JOIN item_rows i ON i.order_item_id = p.order_item_id
JOIN order_facts o ON o.order_id = p.order_id
