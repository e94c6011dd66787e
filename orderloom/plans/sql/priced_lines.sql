-- Item codes and unit prices, with shipping items as pseudo-products.
-- uses: item_rows, sku_catalogue, order_extras
WITH quotients AS (
    SELECT *,
           order_item_type = 'shipping' AS is_shipping,
           is_number(line_total) AND TRY_CAST(line_total AS DOUBLE) > 0 AS is_charged,
           CASE WHEN is_charged AND is_number(qty)
                THEN TRY_CAST(line_total AS DOUBLE) / nullif(TRY_CAST(qty AS DOUBLE), 0) END AS each,
           printf('%.13e', abs(each)) AS scientific,
           rtrim(replace(split_part(scientific, 'e', 1), '.', ''), '0') AS digits,
           TRY_CAST(split_part(scientific, 'e', 2) AS INTEGER) + 1 AS whole_digits
    FROM item_rows
)
SELECT order_item_id, order_id,
       CASE WHEN is_shipping THEN 'SHIPPING - FLAT'
            WHEN variation_sku <> '' THEN v.cut_sku
            ELSE coalesce(p.cut_base_sku, '') END AS model_us,
       replace(model_us, ':', '-') AS warehouse_sku_us,
       CASE WHEN is_shipping THEN 'SHIPPING - FLAT' ELSE coalesce(p.base_sku, '') END AS model_ca,
       replace(model_ca, ':', '-') AS warehouse_sku_ca,
       CASE WHEN is_shipping AND item_name <> 'Flat Rate' THEN 'Wholesale Flat Rate'
            ELSE item_name END AS description,
       CASE WHEN is_shipping THEN '1' ELSE qty END AS quantity,
       CASE WHEN is_shipping THEN shipping_cost
            WHEN NOT is_charged THEN '0'
            WHEN each IS NOT NULL THEN if(each < 0, '-', '') || CASE
                WHEN whole_digits <= 0 THEN '0.' || repeat('0', -whole_digits) || digits
                WHEN whole_digits >= length(digits) THEN rpad(digits, whole_digits, '0')
                ELSE left(digits, whole_digits) || '.' || substr(digits, whole_digits + 1) END
       END AS price,
       CASE WHEN is_shipping THEN shipping_cost ELSE line_total END AS amount,
       CASE WHEN is_shipping THEN '0' ELSE line_tax END AS item_tax
FROM quotients
JOIN order_extras USING (order_id)
LEFT JOIN sku_catalogue p ON p.post_id = as_id(product_id)
LEFT JOIN sku_catalogue v ON v.post_id = as_id(variation_id)
