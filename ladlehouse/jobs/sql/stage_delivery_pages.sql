-- Without the payload, whose layout is open.
-- uses: polled_records, cursors
WITH unseen AS (
    SELECT if(json_type(record, '$.delivery_id') = 'VARCHAR', record ->> '$.delivery_id', NULL) AS object_id,
           try_cast(regexp_extract(record ->> '$.delivery_ts', '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?$')
               AS TIMESTAMP) AS update_ts
    FROM polled_records WHERE endpoint = 'deliveries'
    EXCEPT SELECT object_id, update_ts FROM deliverysystem_deliveries
)
SELECT (SELECT coalesce(max(id), 0) FROM deliverysystem_deliveries) + row_number() OVER (ORDER BY update_ts, object_id)
    AS id, *,
       epoch_us(max(update_ts) OVER ()) // 1000000 AS new_cursor
FROM unseen
WHERE object_id IS NOT NULL AND epoch_us(update_ts) >= 1000000 * (SELECT c.deliverysystem_deliveries FROM cursors c)
