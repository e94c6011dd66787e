-- The archive after both stores have run in July 2024 and in January 2025.
-- uses: pending_lines, feed_lines, subscription_states
WITH july AS (
    SELECT * FROM pending_lines
    WHERE order_date IS NULL OR order_date <= TIMESTAMP '2024-07-01 06:00:00'
    QUALIFY count(*) OVER () >= 2
), settled AS (
    SELECT order_item_id FROM july
    WHERE is_paid(status) AND order_id <> 0
      AND NOT (order_type = 'subscription' AND order_id IN (SELECT order_id FROM subscription_states))
), january AS (
    SELECT * FROM pending_lines ANTI JOIN settled USING (order_item_id)
    WHERE order_date IS NULL OR order_date <= TIMESTAMP '2025-01-01 06:00:00'
    QUALIFY count(*) OVER () >= 2
), runs AS (
    SELECT '240701-06-00-00' AS run_stamp, order_item_id FROM july
    UNION ALL
    SELECT '250101-06-00-00', order_item_id FROM january
), per_order AS (
    SELECT store, run_stamp, order_id,
           if(store = 'US', is_paid(status), status = 'wc-processing') AS takes_goods,
           if(takes_goods, count(*) FILTER (store = 'CA' OR warehouse_sku <> 'SHIPPING - FLAT')
              + if(user_role = 'wholesale_subscriber', 0, if(store = 'US', 2, 1)), 0) AS warehouse,
           if(takes_goods, count(*), 0) AS merchant,
           if(is_paid(status), 1, 0) AS payments
    FROM runs JOIN feed_lines USING (order_item_id)
    GROUP BY store, run_stamp, order_id, status, user_role
)
SELECT store, run_stamp, feed, CAST(sum(size) AS BIGINT) AS records,
       count(*) FILTER (size > 0) AS invoices
FROM per_order UNPIVOT (size FOR feed IN (warehouse, merchant, payments))
GROUP BY ALL
