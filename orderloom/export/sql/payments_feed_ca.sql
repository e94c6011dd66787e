-- The Canadian payments feed.
-- uses: payment_rows
SELECT * EXCLUDE (store), 'HSBC CDN Account' AS bank_code FROM payment_rows WHERE store = 'CA'
