-- uses: cursors
SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_ts, id)::INTEGER AS version_number
FROM (SELECT *, id > (SELECT dm_orders FROM cursors) AS is_new FROM ordersystem_orders)
QUALIFY bool_or(is_new) OVER (PARTITION BY object_id)
