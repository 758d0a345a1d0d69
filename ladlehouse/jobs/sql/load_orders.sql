-- Without the surrogate, whose values are open.
-- uses: winning_orders
SELECT * EXCLUDE (staging_id, user_login) FROM winning_orders
