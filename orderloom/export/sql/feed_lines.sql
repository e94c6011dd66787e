-- Both stores' pending lines as feed text.
-- uses: order_lines_us, order_lines_ca
WITH lines AS (
    SELECT 'US' AS store, * FROM order_lines_us
    UNION ALL
    SELECT 'CA', * FROM order_lines_ca
), dated AS (
    SELECT * REPLACE (strftime(order_date, '%Y-%m-%d %H:%M:%S') AS order_date,
                      if(payment_flag = 'P', affiliate_amount, '') AS affiliate_amount),
           '' AS bill_address_3, '' AS ship_address_3, '' AS po_number, '' AS ship_date
    FROM lines
)
SELECT order_item_id, order_id, coalesce(COLUMNS(* EXCLUDE (order_item_id, order_id)), '')
FROM dated
