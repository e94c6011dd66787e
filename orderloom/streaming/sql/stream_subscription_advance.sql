-- The counters of each order with a counted shipment.
-- uses: subscription_advance
SELECT * FROM subscription_advance WHERE shipments > 0
