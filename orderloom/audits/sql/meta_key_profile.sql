-- How often each key occurs, and what its values look like.
-- uses: meta_rows
SELECT table_name, coalesce(meta_key, '') AS meta_key, count(*) AS row_count,
       count(DISTINCT owner_id) AS owners,
       count(*) FILTER (meta_value IS NULL) AS null_values,
       count(*) FILTER (meta_value = '') AS empty_values,
       count(*) FILTER (is_number(meta_value)) AS numeric_values,
       count(DISTINCT meta_value) AS distinct_values,
       CAST(max(length(meta_value)) AS INTEGER) AS max_length
FROM meta_rows
GROUP BY 1, 2
