-- Per invoice in the US feeds, what was charged against what was sold.
-- uses: warehouse_feed_us, merchant_feed_us, payments_feed_us
WITH figures AS (
    SELECT invoice_no, as_number(amount) AS picked FROM warehouse_feed_us
    UNION ALL BY NAME
    SELECT invoice_no, as_number(amount) AS sold, as_number(item_tax) AS taxed FROM merchant_feed_us
    UNION ALL BY NAME
    SELECT invoice_no, as_number(order_total) AS total FROM payments_feed_us
)
SELECT invoice_no, exact_sum(picked) AS warehouse_amount, exact_sum(sold) AS merchant_amount,
       exact_sum(taxed) AS merchant_tax, any_value(total) AS charged,
       CAST(charged - merchant_amount - merchant_tax AS DECIMAL(28, 4)) AS difference,
       coalesce(difference BETWEEN -0.01 AND 0.01, false) AS balanced
FROM figures
GROUP BY invoice_no
