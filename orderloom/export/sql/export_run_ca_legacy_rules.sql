-- What a Canadian run by the legacy rules does for each pending order.
-- uses: order_lines_ca, run_counts
WITH lines AS (
    SELECT *, status = 'wc-processing' AS goods,
           goods AND user_role <> 'wholesale_subscriber' AS retail
    FROM order_lines_ca WHERE (SELECT would_run FROM run_counts)
), flagged AS (
    SELECT *, order_id IS DISTINCT FROM lag(order_id) OVER (ORDER BY order_item_id) AS pays,
           goods AND order_id IS DISTINCT FROM
               lag(order_id) OVER (PARTITION BY goods ORDER BY order_item_id) AS shows_affiliate,
           retail AND order_id IS DISTINCT FROM
               lag(order_id) OVER (PARTITION BY retail ORDER BY order_item_id) AS needs_packaging
    FROM lines
)
SELECT order_id, invoice_no, status,
       count(*) FILTER (goods) + count(*) FILTER (needs_packaging) AS warehouse_rows,
       count(*) FILTER (goods) AS merchant_rows,
       count(*) FILTER (is_paid(status) AND pays) AS payment_rows,
       count(*) FILTER (shows_affiliate AND affiliate_amount <> '') AS affiliate_rows,
       count(*) FILTER (order_type <> 'subscription' AND order_id <> 0) AS ledger_rows_added
FROM flagged
GROUP BY ALL
