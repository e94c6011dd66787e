-- The first row of each post and key.
SELECT post_id, meta_key, meta_value
FROM postmeta
QUALIFY row_number() OVER (PARTITION BY post_id, meta_key ORDER BY meta_id) = 1
