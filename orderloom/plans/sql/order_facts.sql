-- One typed row per order.
-- uses: order_attributes, order_parties
SELECT order_id, order_date, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       status, is_paid(status) AS paid,
       nullif(as_id(customer_id), 0) AS customer_id,
       nullif(lower(trim(email, ' ')), '') AS buyer_email,
       if(user_role = 'wholesale_subscriber', 'wholesale', 'retail') AS channel,
       payment_method,
       coalesce(upper(trim(currency_code, ' ')), '') AS currency_code,
       coalesce(upper(trim(ship_country, ' ')), '') AS ship_country,
       coalesce(upper(trim(ship_state, ' ')), '') AS ship_state,
       as_number(order_total) AS total, as_number(order_tax) AS tax, as_number(shipping_fee) AS shipping
FROM order_attributes JOIN order_parties USING (order_id)
