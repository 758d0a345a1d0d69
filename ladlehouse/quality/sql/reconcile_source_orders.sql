-- uses: cursors
SELECT _id AS order_key, update_ts AS source_ts, staged_ts,
       CASE WHEN source_ts IS NULL THEN 'no_time' WHEN source_ts = staged_ts THEN 'in_sync'
            WHEN source_ts < staged_ts THEN 'source_older'
            WHEN epoch_us(source_ts) > (SELECT c.ordersystem_orders FROM cursors c) THEN 'pending'
            ELSE 'missed' END AS sync_state
FROM source_orders
LEFT JOIN (SELECT object_id AS _id, max(update_ts) AS staged_ts FROM ordersystem_orders GROUP BY ALL) USING (_id)
