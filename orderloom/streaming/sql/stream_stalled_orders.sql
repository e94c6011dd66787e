-- Orders whose open period in processing began more than a week before the latest change.
-- uses: order_status_history
WITH waiting AS (
    SELECT order_id, valid_from,
           epoch_us((SELECT max(changed_at) FROM order_changes)) - epoch_us(valid_from) AS waited
    FROM order_status_history
    WHERE valid_to IS NULL AND status = 'wc-processing'
)
SELECT order_id, valid_from AS processing_since,
       CAST(waited // 86400000000 AS INTEGER) AS days_waiting
FROM waiting
WHERE waited > 7 * 86400000000
