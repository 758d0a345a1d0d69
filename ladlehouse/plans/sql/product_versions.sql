-- uses: menu_rows, restaurant_versions
SELECT product_id, restaurant_id, restaurant_name, product_name, round(price, 2)::DECIMAL(14,2) AS product_price,
       update_ts AS active_from,
       lead(update_ts) OVER (PARTITION BY product_id ORDER BY update_ts) AS next_from,
       strftime(coalesce(next_from - INTERVAL 1 SECOND, TIMESTAMP '5999-01-01'), '%Y-%m-%d %H:%M:%S.%f') AS active_to
FROM (
    SELECT menu_rows.*, restaurant_id, restaurant_name, active_from AS update_ts
    FROM menu_rows JOIN restaurant_versions USING (staging_id)
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND round(price, 2) BETWEEN 0 AND 999999999999.99
    QUALIFY row_number() OVER (PARTITION BY product_id, active_from ORDER BY staging_id DESC, entry_index DESC) = 1
)
