-- The US feeds' records as they are with an empty ledger, each with its order.
WITH given_ledger AS (FROM ledger)
SELECT *, CAST(regexp_extract(record, '"WUS-(-?[0-9]+)"', 1) AS BIGINT) AS order_id
FROM (WITH ledger AS (FROM given_ledger LIMIT 0) FROM {{feed_csv_records}})
