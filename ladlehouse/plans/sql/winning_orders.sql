-- uses: order_rows, user_versions, restaurant_versions
SELECT o.staging_id, order_key, order_status, update_ts AS order_ts, user_id, u.active_from AS user_active_from,
       restaurant_id, r.active_from AS restaurant_active_from, user_login
FROM order_rows o JOIN user_versions u USING (user_id) JOIN restaurant_versions r USING (restaurant_id)
WHERE year(update_ts) BETWEEN 2022 AND 2499 AND order_status IS NOT NULL AND u.next_from IS NULL AND r.next_from IS NULL
QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY update_ts DESC, o.staging_id DESC) = 1
