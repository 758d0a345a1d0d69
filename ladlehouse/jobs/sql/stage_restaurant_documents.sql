-- Without the payload, whose layout is open.
-- uses: exported_versions, cursors
SELECT (SELECT coalesce(max(id), 0) FROM ordersystem_restaurants) + row_number() OVER (ORDER BY update_ts, exported_id)
    AS id,
       exported_id AS object_id, update_ts, epoch_us(max(update_ts) OVER ()) AS new_cursor
FROM exported_versions
WHERE table_name = 'export_restaurants' AND epoch_us(update_ts) > (SELECT c.ordersystem_restaurants FROM cursors c)
