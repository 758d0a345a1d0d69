-- Without the payload, whose layout is open.
-- uses: polled_records, cursors
WITH listed AS (
    SELECT list_position, if(json_type(record, '$._id') = 'VARCHAR', record ->> '$._id', NULL) AS object_id
    FROM polled_records
    WHERE endpoint = 'couriers' AND list_position >= (SELECT c.deliverysystem_couriers FROM cursors c)
    QUALIFY row_number() OVER (PARTITION BY list_position ORDER BY response_id DESC) = 1
)
SELECT (SELECT coalesce(max(id), 0) FROM deliverysystem_couriers) + row_number() OVER (ORDER BY list_position) AS id, *,
       (SELECT c.deliverysystem_couriers FROM cursors c) + (SELECT count(*) FROM listed) AS new_cursor
FROM listed
WHERE object_id IS NOT NULL
