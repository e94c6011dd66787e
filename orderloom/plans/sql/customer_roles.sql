-- The first role in each user's first role map.
SELECT user_id,
       coalesce(replace(split_part(split_part(meta_value, ':', 5), ';', 1), '"', ''), '') AS user_role,
       user_role = 'wholesale_subscriber' AS wholesale
FROM usermeta
WHERE meta_key = 'wpxa_capabilities'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY umeta_id) = 1
