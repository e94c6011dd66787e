-- The rows of all key/value tables.
SELECT 'postmeta' AS table_name, meta_id AS row_id, post_id AS owner_id, meta_key, meta_value
FROM postmeta
UNION ALL
SELECT 'order_itemmeta', meta_id, order_item_id, meta_key, meta_value FROM order_itemmeta
UNION ALL
SELECT 'usermeta', umeta_id, user_id, meta_key, meta_value FROM usermeta
