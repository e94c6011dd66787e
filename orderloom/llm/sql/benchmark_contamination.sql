-- Every shingle of every item is sought in every document.
WITH item_words AS (
    SELECT item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM benchmark
), item_shingles AS (
    SELECT DISTINCT item_id, words, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1),
        lambda start: ' ' || array_to_string(words[start:start + 4], ' ') || ' ')) AS shingle
    FROM item_words WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY item_id, words) AS size FROM item_shingles
), spelled AS (
    SELECT doc_id, ' ' || regexp_replace(lower(text), '[^\p{L}\p{M}\p{N}]+', ' ', 'g') || ' ' AS text
    FROM documents
), shares AS (
    SELECT doc_id, item_id, count(*) / size AS containment
    FROM spelled JOIN sized ON contains(text, shingle)
    GROUP BY doc_id, item_id, words, size HAVING 100 * count(*) >= 80 * size
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(DISTINCT item_id) AS n_items,
    first(item_id ORDER BY containment DESC, item_id) AS item_id,
    coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN shares USING (doc_id) GROUP BY doc_id
