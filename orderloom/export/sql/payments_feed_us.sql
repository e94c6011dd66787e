-- The US payments feed.
-- uses: payment_rows
SELECT * EXCLUDE (store), 'HSBC Bank' AS bank_code FROM payment_rows WHERE store = 'US'
