-- Flags from comparing each pending line with the one before it in its sequence.
-- uses: pending_lines, order_parties
WITH lines AS (
    SELECT order_item_id, order_id, is_paid(status) AS paid,
           paid AND user_role <> 'wholesale_subscriber' AS retail
    FROM pending_lines JOIN order_parties USING (order_id)
)
SELECT order_item_id, order_id,
       if(order_id = lag(order_id) OVER (ORDER BY order_item_id), 'NP', 'P') AS payment_flag,
       paid AND order_id IS DISTINCT FROM
           lag(order_id) OVER (PARTITION BY paid ORDER BY order_item_id) AS shows_affiliate,
       retail AND order_id IS DISTINCT FROM
           lag(order_id) OVER (PARTITION BY retail ORDER BY order_item_id) AS needs_packaging
FROM lines
