-- Figures of each database table.
WITH cells (table_name, id, texts, others_null) AS (
    SELECT 'posts', id, [post_status, post_type], [post_date IS NULL] FROM posts
    UNION ALL
    SELECT 'postmeta', meta_id, [meta_key, meta_value], [] FROM postmeta
    UNION ALL
    SELECT 'order_items', order_item_id, [order_item_name, order_item_type], [] FROM order_items
    UNION ALL
    SELECT 'order_itemmeta', meta_id, [meta_key, meta_value], [] FROM order_itemmeta
    UNION ALL
    SELECT 'usermeta', umeta_id, [meta_key, meta_value], [] FROM usermeta
    UNION ALL
    SELECT 'referrals', referral_id, [reference, context, amount], [] FROM referrals
    UNION ALL
    SELECT 'ledger', order_id, [invoice_no, order_type],
           [order_qty IS NULL, processed_qty IS NULL, remaining_qty IS NULL]
    FROM ledger
)
SELECT table_name, count(id) AS row_count, min(id) AS min_id, max(id) AS max_id,
       CAST(coalesce(sum(len(texts) - list_count(texts) + len([1 FOR x IN others_null IF x])), 0)
            AS BIGINT) AS null_cells,
       CAST(coalesce(sum(list_sum([length(text) FOR text IN texts])), 0) AS BIGINT) AS text_chars
FROM (VALUES ('posts'), ('postmeta'), ('order_items'), ('order_itemmeta'), ('usermeta'),
             ('referrals'), ('ledger')) AS names (table_name)
LEFT JOIN cells USING (table_name)
GROUP BY table_name
