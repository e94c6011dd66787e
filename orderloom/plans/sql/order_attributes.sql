-- One wide row per order.
-- uses: orders_of_posts, first_post_values
SELECT order_id, order_date, status,
       max(meta_value) FILTER (meta_key = '_customer_user') AS customer_id,
       max(meta_value) FILTER (meta_key = '_billing_email') AS email,
       max(meta_value) FILTER (meta_key = '_billing_phone') AS telephone,
       max(meta_value) FILTER (meta_key = '_billing_first_name') AS bill_first_name,
       max(meta_value) FILTER (meta_key = '_billing_last_name') AS bill_last_name,
       max(meta_value) FILTER (meta_key = '_billing_company') AS bill_company,
       max(meta_value) FILTER (meta_key = '_billing_address_1') AS bill_address_1,
       max(meta_value) FILTER (meta_key = '_billing_address_2') AS bill_address_2,
       max(meta_value) FILTER (meta_key = '_billing_city') AS bill_city,
       max(meta_value) FILTER (meta_key = '_billing_state') AS bill_state,
       max(meta_value) FILTER (meta_key = '_billing_postcode') AS bill_postcode,
       max(meta_value) FILTER (meta_key = '_billing_country') AS bill_country,
       max(meta_value) FILTER (meta_key = '_shipping_first_name') AS ship_first_name,
       max(meta_value) FILTER (meta_key = '_shipping_last_name') AS ship_last_name,
       max(meta_value) FILTER (meta_key = '_shipping_company') AS ship_company,
       max(meta_value) FILTER (meta_key = '_shipping_address_1') AS ship_address_1,
       max(meta_value) FILTER (meta_key = '_shipping_address_2') AS ship_address_2,
       max(meta_value) FILTER (meta_key = '_shipping_city') AS ship_city,
       max(meta_value) FILTER (meta_key = '_shipping_state') AS ship_state,
       max(meta_value) FILTER (meta_key = '_shipping_postcode') AS ship_postcode,
       max(meta_value) FILTER (meta_key = '_shipping_country') AS ship_country,
       max(meta_value) FILTER (meta_key = '_order_total') AS order_total,
       max(meta_value) FILTER (meta_key = '_order_tax') AS order_tax,
       max(meta_value) FILTER (meta_key = '_order_shipping') AS shipping_fee,
       max(meta_value) FILTER (meta_key = '_order_currency') AS currency_code,
       max(meta_value) FILTER (meta_key = '_payment_method') AS payment_method,
       max(meta_value) FILTER (meta_key = '_paid_date') AS paid_date,
       max(meta_value) FILTER (meta_key = '_price') AS retail_price,
       max(meta_value) FILTER (meta_key = '_wholesale_price') AS wholesale_price,
       max(meta_value) FILTER (meta_key = '_wc_moneris_card_type') AS card_type,
       max(meta_value) FILTER (meta_key = '_wc_moneris_card_expiry_date') AS card_expiry,
       max(meta_value) FILTER (meta_key = '_wc_moneris_account_four') AS card_last4,
       max(meta_value) FILTER (meta_key = '_wc_moneris_receipt_id') AS receipt_id,
       max(meta_value) FILTER (meta_key = '_wc_moneris_reference_num') AS reference_num
FROM orders_of_posts
LEFT JOIN first_post_values ON post_id = order_id
GROUP BY order_id, order_date, status
