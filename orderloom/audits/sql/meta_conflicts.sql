-- Attributes stored more than once.
-- uses: meta_rows
SELECT table_name, owner_id, meta_key, count(*) AS row_count,
       count(DISTINCT [meta_value]) AS distinct_values,
       first(meta_value ORDER BY row_id) AS first_text,
       last(meta_value ORDER BY row_id) AS last_text,
       first_text IS DISTINCT FROM last_text AS differs
FROM meta_rows
WHERE meta_key IS NOT NULL
GROUP BY table_name, owner_id, meta_key
HAVING count(*) > 1
