-- The units of each SKU on the US pick list.
-- uses: warehouse_feed_us
SELECT warehouse_sku, count(*) AS row_count, count(DISTINCT invoice_no) AS invoices,
       exact_sum(number) AS units, count(*) - count(number) AS unreadable_rows
FROM (SELECT *, as_number(quantity) AS number FROM warehouse_feed_us)
GROUP BY warehouse_sku
