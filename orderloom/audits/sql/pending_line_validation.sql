-- The faults of paid pending lines, and the orders held back for them.
-- uses: order_lines_us
WITH judged AS (
    SELECT order_item_id, order_id, list_filter([
        if(is_number(amount), NULL, 'bad_amount'),
        if(is_number(quantity) AND regexp_full_match(quantity, '0*[1-9][0-9]*(\.0+)?'),
           NULL, 'bad_quantity'),
        if(trim(ship_address_1, ' ') <> '' AND trim(ship_city, ' ') <> ''
           AND trim(ship_postcode, ' ') <> '' AND trim(ship_country, ' ') <> '', NULL, 'no_address'),
        if(trim(model, ' ') <> '', NULL, 'no_sku')
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM order_lines_us
    WHERE is_paid(status)
)
SELECT *, bool_or(len(reasons) > 0) OVER (PARTITION BY order_id) AS quarantined FROM judged
