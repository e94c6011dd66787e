-- Each order's unbroken periods in one status.
WITH starts AS (
    SELECT * FROM (SELECT DISTINCT * FROM order_changes WHERE new_status IS NOT NULL)
    QUALIFY new_status IS DISTINCT FROM
        lag(new_status) OVER (PARTITION BY order_id ORDER BY changed_at, change_id)
)
SELECT order_id, CAST(row_number() OVER in_order AS INTEGER) AS period_no, new_status AS status,
       changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to
FROM starts
WINDOW in_order AS (PARTITION BY order_id ORDER BY changed_at, change_id)
