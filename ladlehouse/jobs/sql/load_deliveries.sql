-- Without the surrogate, whose values are open.
-- uses: winning_deliveries
SELECT * EXCLUDE (order_key) FROM winning_deliveries
