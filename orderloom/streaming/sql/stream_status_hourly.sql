-- Distinct changes and orders per hour and status.
SELECT date_trunc('hour', changed_at) AS hour_start, new_status,
       count(DISTINCT change_id) AS changes, count(DISTINCT order_id) AS order_count
FROM order_changes
WHERE new_status IS NOT NULL
GROUP BY ALL
