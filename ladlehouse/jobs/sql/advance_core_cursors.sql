WITH readers(cursor_name, feed) AS (
    VALUES ('dm_couriers', 'couriers'), ('dm_users', 'users'), ('dm_restaurants', 'restaurants'),
           ('dm_products', 'restaurants'), ('dm_orders', 'orders'), ('dm_timestamps_orders', 'orders'),
           ('fct_product_sales', 'orders'), ('dm_deliveries', 'deliveries'), ('dm_timestamps_deliveries', 'deliveries')
),
positions AS (
    SELECT *, (SELECT coalesce(max(c.cut_param), 0) FROM cut_param c WHERE table_name = cursor_name) AS old_cursor
    FROM readers
),
staged AS (
    SELECT 'couriers' AS feed, id, object_id FROM deliverysystem_couriers
    UNION ALL SELECT 'users', id, object_id FROM ordersystem_users
    UNION ALL SELECT 'restaurants', id, object_id FROM ordersystem_restaurants
    UNION ALL SELECT 'orders', id, object_id FROM ordersystem_orders
    UNION ALL SELECT 'deliveries', id, object_id FROM deliverysystem_deliveries
)
SELECT cursor_name, old_cursor, count(id) AS new_rows, count(DISTINCT object_id) AS changed_keys,
       coalesce(max(id), old_cursor) AS new_cursor, count(id) > 0 AS logged
FROM positions LEFT JOIN staged ON staged.feed = positions.feed AND id > old_cursor
GROUP BY cursor_name, old_cursor
