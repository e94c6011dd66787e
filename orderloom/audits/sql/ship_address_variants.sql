-- Spellings of an address that are one or two edits apart.
-- DuckDB measures distance in bytes, so each pair's characters are first given one byte each.
-- uses: order_attributes
WITH spellings AS (
    SELECT regexp_replace(lower(ship_country), '[ .,]', '', 'g') AS country,
           regexp_replace(lower(ship_postcode), '[ .,]', '', 'g') AS postcode,
           regexp_replace(lower(ship_address_1), '[ .,]', '', 'g') AS address,
           count(*) AS order_count
    FROM order_attributes
    GROUP BY ALL
), pairs AS (
    SELECT country, postcode, a.address AS address_a, b.address AS address_b,
           array_to_string(list_distinct(string_split(a.address || b.address, '')), '') AS letters,
           array_to_string([chr(CAST(code AS INTEGER)) FOR code IN range(1, 128)], '') AS bytes,
           a.order_count AS orders_a, b.order_count AS orders_b
    FROM spellings a JOIN spellings b USING (country, postcode)
    WHERE country <> '' AND postcode <> '' AND a.address <> '' AND a.address < b.address
      AND regexp_replace(a.address, '[^0-9]', '', 'g') = regexp_replace(b.address, '[^0-9]', '', 'g')
)
SELECT country, postcode, address_a, address_b,
       CAST(levenshtein(translate(address_a, letters, bytes), translate(address_b, letters, bytes))
            AS INTEGER) AS distance,
       orders_a, orders_b
FROM pairs
WHERE distance <= 2
