-- What a Canadian run does for each pending order.
-- uses: run_results
SELECT * EXCLUDE (store) FROM run_results WHERE store = 'CA'
