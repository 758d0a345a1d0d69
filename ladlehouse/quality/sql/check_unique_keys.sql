-- uses: delivery_rows, latest_orders, item_rows, payment_rows
WITH counted(rule_name, key_1, key_2) AS (
    SELECT 'user_version', object_id, strftime(update_ts, '%Y-%m-%d %H:%M:%S.%f') FROM ordersystem_users
    UNION ALL SELECT 'restaurant_version', object_id, strftime(update_ts, '%Y-%m-%d %H:%M:%S.%f')
        FROM ordersystem_restaurants
    UNION ALL SELECT 'courier', object_id, '' FROM deliverysystem_couriers
    UNION ALL SELECT 'order_delivery', order_key, '' FROM (SELECT DISTINCT order_key, delivery_id FROM delivery_rows)
    UNION ALL SELECT 'order_item', order_key, product_id FROM latest_orders JOIN item_rows USING (staging_id)
    UNION ALL SELECT 'bonus_line', order_key, product_id FROM payment_rows
)
SELECT rule_name, key_1, key_2, count(*) AS occurrences
FROM counted
WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
