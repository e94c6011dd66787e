-- Orders linked by any chain of shared accounts, e-mails or phones.
-- uses: order_facts, order_attributes
WITH RECURSIVE shown AS (
    SELECT order_id, unnest(['account ' || f.customer_id, 'email ' || buyer_email,
                             if(length(digits) >= 7 AND trim(digits, '0') <> '', 'phone ' || digits, NULL),
                             'order ' || order_id]) AS identifier
    FROM order_facts f
    JOIN (SELECT order_id, regexp_replace(telephone, '[^0-9]', '', 'g') AS digits FROM order_attributes)
        USING (order_id)
), spokes AS (
    SELECT order_id, min(order_id) OVER (PARTITION BY identifier) AS hub
    FROM shown
    WHERE identifier IS NOT NULL
), links (source, target) AS (
    SELECT order_id, hub FROM spokes UNION SELECT hub, order_id FROM spokes
), reached (origin, order_id) AS (
    SELECT source, source FROM links GROUP BY source HAVING min(target) = source
    UNION
    SELECT origin, target FROM reached JOIN links ON source = order_id WHERE target > origin
)
SELECT order_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY order_id
