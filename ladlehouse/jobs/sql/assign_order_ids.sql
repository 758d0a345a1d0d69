-- uses: cursors
SELECT order_key, row_number() OVER (ORDER BY assigned_run, update_ts, order_key) AS surrogate_id, assigned_run
FROM (
    SELECT object_id AS order_key, if(id <= (SELECT dm_orders FROM cursors), 1, 2) AS assigned_run, update_ts
    FROM ordersystem_orders
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY id > (SELECT dm_orders FROM cursors), update_ts) = 1
)
