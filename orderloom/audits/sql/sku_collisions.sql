-- Warehouse codes that different SKUs turn into.
-- uses: sku_catalogue
SELECT replace(if(post_type = 'product', cut_base_sku, cut_sku), ':', '-') AS warehouse_sku,
       list(DISTINCT sku ORDER BY sku) AS raw_skus, count(*) AS post_count
FROM sku_catalogue JOIN posts ON id = post_id
WHERE post_type IN ('product', 'product_variation')
GROUP BY 1
HAVING warehouse_sku <> '' AND count(DISTINCT sku) > 1
