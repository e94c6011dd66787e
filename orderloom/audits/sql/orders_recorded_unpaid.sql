-- Paid orders that were unpaid when first recorded.
-- uses: orders_of_posts
WITH recorded AS (
    SELECT order_id, min(processed_date) AS recorded_at FROM ledger WHERE processed = 1 GROUP BY 1
)
SELECT order_id, recorded_at,
       last(new_status ORDER BY changed_at, change_id) FILTER (changed_at <= recorded_at) AS status_then,
       status AS status_now,
       min(changed_at) FILTER (changed_at > recorded_at AND is_paid(new_status)) AS paid_at
FROM orders_of_posts JOIN recorded USING (order_id) JOIN order_changes USING (order_id)
WHERE is_paid(status) AND new_status IS NOT NULL
GROUP BY order_id, recorded_at, status
HAVING NOT is_paid(status_then)
