-- Recorded orders that were edited, cancelled or refunded.
-- uses: orders_of_posts, first_post_values
WITH recorded AS (
    SELECT order_id, max(processed_date) AS recorded_at FROM ledger WHERE processed = 1 GROUP BY 1
), refund_posts AS (
    SELECT post_parent, as_number(meta_value) AS amount
    FROM posts LEFT JOIN first_post_values ON post_id = id AND meta_key = '_refund_amount'
    WHERE post_type = 'shop_order_refund'
), figures AS (
    SELECT o.order_id, status, recorded_at,
           (SELECT count(DISTINCT change_id) FROM order_changes c
            WHERE c.order_id = o.order_id AND new_status IS NULL AND changed_at > recorded_at)
               AS late_edits,
           count(post_parent) AS refunds, exact_sum(amount) AS refunded
    FROM orders_of_posts o
    JOIN recorded r ON r.order_id = o.order_id
    LEFT JOIN refund_posts ON post_parent = o.order_id
    GROUP BY o.order_id, status, recorded_at
)
SELECT * FROM figures
WHERE late_edits > 0 OR refunds > 0 OR status IN ('wc-cancelled', 'wc-refunded')
