-- Sets of two to four SKUs that are in enough baskets.
-- uses: sold_goods
WITH contents AS (
    SELECT DISTINCT order_id, sku FROM sold_goods
), limits AS (
    SELECT count(DISTINCT order_id) AS all_baskets, greatest(3, all_baskets / 10000) AS least_count
    FROM contents
), ones AS (
    SELECT * FROM contents
    QUALIFY count(*) OVER (PARTITION BY sku) >= (SELECT least_count FROM limits)
), twos AS (
    SELECT order_id, [a.sku, b.sku] AS kit
    FROM ones a JOIN ones b USING (order_id)
    WHERE a.sku < b.sku
    QUALIFY count(*) OVER (PARTITION BY a.sku, b.sku) >= (SELECT least_count FROM limits)
), threes AS (
    SELECT order_id, list_append(a.kit, b.kit[2]) AS kit
    FROM twos a JOIN twos b USING (order_id)
    WHERE a.kit[1] = b.kit[1] AND a.kit[2] < b.kit[2]
    QUALIFY count(*) OVER (PARTITION BY a.kit, b.kit) >= (SELECT least_count FROM limits)
), fours AS (
    SELECT order_id, list_append(a.kit, b.kit[3]) AS kit
    FROM threes a JOIN threes b USING (order_id)
    WHERE a.kit[1:2] = b.kit[1:2] AND a.kit[3] < b.kit[3]
    QUALIFY count(*) OVER (PARTITION BY a.kit, b.kit) >= (SELECT least_count FROM limits)
)
SELECT kit AS skus, CAST(len(kit) AS INTEGER) AS kit_size, count(*) AS baskets,
       count(*) / (SELECT all_baskets FROM limits) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY kit
