-- Feed lines and the packaging rows of retail orders.
-- uses: feed_lines
SELECT *, 0 AS slot FROM feed_lines
UNION ALL
SELECT l.* REPLACE (item AS warehouse_sku, item AS description, '1' AS quantity,
                    '0.00' AS price, '0.00' AS amount, '0.00' AS item_tax), slot
FROM feed_lines l
JOIN (VALUES ('US', -2, 'COL-4000'), ('US', -1, 'Retail Shipper'), ('CA', -1, 'Retail Shipper'))
    AS packaging (store, slot, item) ON packaging.store = l.store
WHERE payment_flag = 'P' AND user_role <> 'wholesale_subscriber'
