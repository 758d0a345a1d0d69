-- uses: sale_rows, load_couriers
SELECT order_key, product_id, order_date, order_status, user_login, product_name, restaurant_id,
       listing_name AS restaurant_name, courier_name, delivery_ts, quantity, total_sum, bonus_payment, bonus_grant
FROM sale_rows JOIN load_couriers USING (courier_id)
