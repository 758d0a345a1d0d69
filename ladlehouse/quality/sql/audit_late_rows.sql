WITH timed(table_name, id, object_id, row_ts) AS (
    SELECT 'ordersystem_users', id, object_id, update_ts FROM ordersystem_users
    UNION ALL SELECT 'ordersystem_restaurants', id, object_id, update_ts FROM ordersystem_restaurants
    UNION ALL SELECT 'ordersystem_orders', id, object_id, update_ts FROM ordersystem_orders
    UNION ALL SELECT 'deliverysystem_deliveries', id, object_id, update_ts FROM deliverysystem_deliveries
    UNION ALL SELECT 'bonussystem_events', id, NULL, event_ts FROM bonussystem_events
)
SELECT table_name, id, row_ts, max(row_ts) OVER (PARTITION BY table_name ORDER BY id) AS high_water_ts,
       (epoch_us(high_water_ts) - epoch_us(row_ts)) // 1000000 AS lag_seconds,
       if(object_id IS NULL, NULL, max(row_ts) OVER (PARTITION BY table_name, object_id ORDER BY id) > row_ts)
           AS superseded
FROM timed
QUALIFY row_ts < high_water_ts
