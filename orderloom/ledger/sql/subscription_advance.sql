-- Each order's counters after its shipments.
-- uses: subscription_states
WITH shipped AS (
    SELECT order_id, count(*) AS shipments,
           list([term(variation_sku, 1), term(variation_sku, 2)] ORDER BY shipped_at, shipment_id)
               AS instalments
    FROM (SELECT DISTINCT * FROM subscription_shipments WHERE variation_sku <> '')
    GROUP BY order_id
), folded AS (
    SELECT order_id, shipments, after_instalments(counters, instalments) AS final
    FROM shipped FULL JOIN subscription_states USING (order_id)
)
SELECT order_id, final[1] AS order_qty, final[2] AS processed_qty, final[3] AS remaining_qty,
       coalesce(shipments, 0) AS shipments
FROM folded
