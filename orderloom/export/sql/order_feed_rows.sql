-- For both stores, each pending order's records in each feed.
-- uses: pick_rows
SELECT store, order_id, invoice_no, status,
       count(*) FILTER (takes_goods AND (store = 'CA' OR warehouse_sku <> 'SHIPPING - FLAT'))
           AS warehouse_rows,
       count(*) FILTER (takes_goods AND slot = 0) AS merchant_rows,
       count(*) FILTER (is_paid(status) AND slot = 0 AND payment_flag = 'P') AS payment_rows
FROM (
    SELECT *, if(store = 'US', is_paid(status), status = 'wc-processing') AS takes_goods FROM pick_rows
)
GROUP BY ALL
