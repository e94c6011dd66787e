-- The US store's pending lines in full.
-- uses: pending_lines, item_rows, priced_lines, order_attributes, order_extras, order_parties
SELECT l.order_item_id, l.order_id, l.order_date, l.status, 'WUS-' || l.order_id AS invoice_no,
       l.order_type, order_item_type, customer_id, email, telephone, user_role,
       bill_first_name, bill_last_name, bill_company, bill_address_1, bill_address_2,
       bill_city, bill_state, bill_postcode, bill_country,
       ship_first_name, ship_last_name, ship_company, ship_address_1, ship_address_2,
       ship_city, ship_state, ship_postcode, ship_country,
       order_total, order_tax, shipping_fee, currency_code, payment_method,
       card_type, card_last4, card_expiry, retail_price, wholesale_price,
       product_id, l.variation_id, quantity, line_subtotal, amount, item_tax,
       if(order_item_type = 'shipping', 'SHIPPING - FLAT', sku) AS sku,
       model_us AS model, warehouse_sku_us AS warehouse_sku, description, price,
       'upsground' AS shipping_method,
       if(order_item_type = 'shipping', shipping_code, NULL) AS shipping_code,
       tax_code, coupon_code, affiliate_amount, payment_flag, bill_name, ship_name, payer_name
FROM pending_lines l
JOIN item_rows i ON i.order_item_id = l.order_item_id
JOIN priced_lines p ON p.order_item_id = l.order_item_id
JOIN order_attributes a ON a.order_id = l.order_id
JOIN order_extras e ON e.order_id = l.order_id
JOIN order_parties n ON n.order_id = l.order_id
