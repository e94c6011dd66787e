-- Each post's first SKU, with and without markers and terms.
-- uses: first_post_values
SELECT post_id,
       coalesce(meta_value, '') AS sku,
       contains(sku, '-sub') AS is_subscription,
       replace(replace(sku, '-reg', ''), '-sub', '') AS base_sku,
       CASE WHEN strpos(sku, '/') > 1 THEN split_part(sku, '/', 1) ELSE sku END AS cut_sku,
       CASE WHEN strpos(base_sku, '/') > 1 THEN split_part(base_sku, '/', 1) ELSE base_sku END
           AS cut_base_sku
FROM first_post_values
WHERE meta_key = '_sku'
