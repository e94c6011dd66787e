-- Each order's customer role, printed names and card brand.
-- uses: order_attributes, customer_roles
SELECT order_id,
       coalesce(user_role, '') AS user_role,
       concat(bill_company, ' ', bill_first_name, ' ', bill_last_name) AS bill_name,
       concat(ship_company, ' ', ship_first_name, ' ', ship_last_name) AS ship_name,
       concat(bill_first_name, ' ', bill_last_name) AS payer_name,
       CASE translate(card_type, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           WHEN 'mc' THEN 'MasterCard'
           WHEN 'mastercard' THEN 'MasterCard'
           WHEN 'visa' THEN 'Visa'
           WHEN 'amex' THEN 'American Express'
       END AS card_brand
FROM order_attributes
LEFT JOIN customer_roles ON user_id = as_id(customer_id)
