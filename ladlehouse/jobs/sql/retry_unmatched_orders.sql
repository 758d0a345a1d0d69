-- uses: delivery_rows, transaction_rows, cursors
WITH seen AS (
    SELECT object_id AS order_key, max(id) AS last_id,
           max(id) FILTER (WHERE id <= (SELECT fct_product_sales FROM cursors)) AS last_id_then
    FROM ordersystem_orders GROUP BY object_id HAVING last_id_then IS NOT NULL
),
checked AS (
    SELECT seen.*,
           ['both', 'bonus', 'delivery', NULL][1 + if(delivered <= (SELECT dm_deliveries FROM cursors), 1, 0)
               + if(paid <= (SELECT c.bonussystem_events FROM cursors c), 2, 0)] AS lacked,
           ['both', 'bonus', 'delivery', NULL][1 + if(delivered IS NULL, 0, 1) + if(paid IS NULL, 0, 2)] AS still_lacks
    FROM seen
    LEFT JOIN (SELECT order_key, min(staging_id) AS delivered FROM delivery_rows GROUP BY ALL) USING (order_key)
    LEFT JOIN (SELECT order_key, min(staging_id) AS paid FROM transaction_rows GROUP BY ALL) USING (order_key)
)
SELECT order_key, lacked, still_lacks,
       last_id <= (SELECT coalesce(max(last_id_then), 0) FROM checked WHERE lacked IS NULL) AS lost_by_cursor
FROM checked
WHERE lacked IS NOT NULL
