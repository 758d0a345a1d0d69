-- uses: winning_orders
SELECT order_key, order_status, order_ts, user_id, restaurant_id, staging_id FROM winning_orders
