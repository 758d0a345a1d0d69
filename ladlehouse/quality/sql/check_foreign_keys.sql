-- uses: item_rows, menu_rows, delivery_rows, transaction_rows
WITH dangling(rule_name, missing_key, id) AS (
    SELECT 'order_user', user_id, staging_id FROM order_rows ANTI JOIN ordersystem_users ON user_id = object_id
    UNION ALL SELECT 'order_restaurant', restaurant_id, staging_id
        FROM order_rows ANTI JOIN ordersystem_restaurants ON restaurant_id = object_id
    UNION ALL SELECT 'order_product', product_id, staging_id FROM item_rows ANTI JOIN menu_rows USING (product_id)
    UNION ALL SELECT 'delivery_courier', courier_id, staging_id
        FROM delivery_rows ANTI JOIN deliverysystem_couriers ON courier_id = object_id
    UNION ALL SELECT 'delivery_order', order_key, staging_id
        FROM delivery_rows ANTI JOIN ordersystem_orders ON order_key = object_id
    UNION ALL SELECT 'bonus_order', order_key, staging_id
        FROM transaction_rows ANTI JOIN ordersystem_orders ON order_key = object_id
    UNION ALL SELECT 'account_user', order_user_id, id
        FROM bonussystem_users ANTI JOIN ordersystem_users ON order_user_id = object_id
)
SELECT rule_name, missing_key, count(DISTINCT id) AS child_rows, min(id) AS first_child_id
FROM dangling
WHERE missing_key IS NOT NULL
GROUP BY ALL
