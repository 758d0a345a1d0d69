-- uses: user_rows, menu_rows, item_rows, courier_rows, delivery_rows, payment_rows
WITH gaps(table_name, id, names) AS (
    SELECT 'ordersystem_users', staging_id, [if(user_name IS NULL, 'name', NULL), if(user_login IS NULL, 'login', NULL)]
    FROM user_rows
    UNION ALL SELECT 'ordersystem_restaurants', staging_id, [if(restaurant_name IS NULL, 'name', NULL)]
        FROM restaurant_rows
    UNION ALL SELECT 'ordersystem_restaurants', staging_id, [if(product_id IS NULL, 'menu._id', NULL),
        if(product_name IS NULL, 'menu.name', NULL), if(price IS NULL, 'menu.price', NULL)] FROM menu_rows
    UNION ALL SELECT 'ordersystem_orders', staging_id, [if(user_id IS NULL, 'user.id', NULL),
        if(restaurant_id IS NULL, 'restaurant.id', NULL), if(order_status IS NULL, 'final_status', NULL)]
            FROM order_rows
    UNION ALL SELECT 'ordersystem_orders', staging_id, [if(product_id IS NULL, 'order_items.id', NULL),
        if(quantity IS NULL, 'order_items.quantity', NULL), if(price IS NULL, 'order_items.price', NULL)] FROM item_rows
    UNION ALL SELECT 'deliverysystem_couriers', staging_id, [if(courier_name IS NULL, 'name', NULL)] FROM courier_rows
    UNION ALL SELECT 'deliverysystem_deliveries', staging_id, [if(order_key IS NULL, 'order_id', NULL),
        if(courier_id IS NULL, 'courier_id', NULL), if(address IS NULL, 'address', NULL),
        if(rate IS NULL, 'rate', NULL), if(tip IS NULL, 'tip_sum', NULL)] FROM delivery_rows
    UNION ALL SELECT 'bonussystem_events', staging_id, [if(order_key IS NULL, 'order_id', NULL)] FROM transaction_rows
    UNION ALL SELECT 'bonussystem_events', staging_id, [if(product_id IS NULL, 'product_payments.product_id', NULL),
        if(bonus_payment IS NULL, 'product_payments.bonus_payment', NULL),
        if(bonus_grant IS NULL, 'product_payments.bonus_grant', NULL)] FROM payment_rows
)
SELECT table_name, id, field_name, count(*)::INTEGER AS missing_count
FROM (SELECT table_name, id, unnest(names) AS field_name FROM gaps)
WHERE field_name IS NOT NULL
GROUP BY ALL
