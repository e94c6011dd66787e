-- The Canadian pick list.
-- uses: pick_rows
SELECT order_item_id, slot, order_date, invoice_no,
       bill_name, bill_address_1, bill_address_2, bill_address_3,
       bill_city, bill_state, bill_postcode, bill_country,
       ship_name, ship_address_1, ship_address_2, ship_address_3,
       ship_city, ship_state, ship_postcode, ship_country,
       email, telephone, po_number, ship_date, shipping_method,
       quantity, warehouse_sku, description, price, amount, item_tax
FROM pick_rows
WHERE store = 'CA' AND status = 'wc-processing'
