-- The Canadian merchant feed.
-- uses: feed_lines
SELECT order_item_id, order_date, invoice_no,
       bill_name, bill_address_1, bill_address_2, bill_address_3,
       bill_city, bill_state, bill_postcode, bill_country,
       ship_name, ship_address_1, ship_address_2, ship_address_3,
       ship_city, ship_state, ship_postcode, ship_country,
       email, telephone, po_number, ship_date, shipping_method,
       quantity, model, description, price, amount, item_tax, coupon_code, tax_code, affiliate_amount
FROM feed_lines
WHERE store = 'CA' AND status = 'wc-processing'
