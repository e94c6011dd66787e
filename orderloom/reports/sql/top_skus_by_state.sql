-- The ten most shipped SKUs of each destination.
-- uses: sold_goods, order_facts
WITH totals AS (
    SELECT ship_country, ship_state, sku, exact_sum(g.units) AS units,
           count(DISTINCT order_id) AS order_count
    FROM sold_goods g JOIN order_facts USING (order_id)
    GROUP BY ALL
)
SELECT ship_country, ship_state,
       CAST(row_number() OVER (PARTITION BY ship_country, ship_state ORDER BY units DESC, sku)
            AS INTEGER) AS place,
       sku, units, order_count
FROM totals
QUALIFY place <= 10
