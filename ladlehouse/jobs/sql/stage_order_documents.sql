-- Without the payload, whose layout is open.
-- uses: cursors
SELECT (SELECT coalesce(max(id), 0) FROM ordersystem_orders) + row_number() OVER (ORDER BY update_ts, _id) AS id,
       _id AS object_id, update_ts, epoch_us(max(update_ts) OVER ()) AS new_cursor
FROM source_orders
WHERE epoch_us(update_ts) > (SELECT c.ordersystem_orders FROM cursors c)
