-- The terms in each post's last SKU.
WITH latest AS (
    SELECT post_id, meta_value AS sku
    FROM postmeta
    WHERE meta_key = '_sku'
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY meta_id DESC) = 1
)
SELECT post_id, sku, term(sku, 1) AS months, term(sku, 2) AS bonus, months + bonus AS order_qty
FROM latest
WHERE sku <> ''
