-- uses: latest_orders, latest_deliveries
WITH RECURSIVE homes AS (
    SELECT DISTINCT user_id, address FROM latest_deliveries JOIN latest_orders USING (order_key)
    WHERE address != '' AND user_id IS NOT NULL
),
reached AS (
    SELECT user_id, user_id AS other FROM homes
    UNION
    SELECT reached.user_id, neighbour.user_id
    FROM reached JOIN homes ON homes.user_id = reached.other JOIN homes neighbour ON neighbour.address = homes.address
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size, address_count
FROM reached JOIN (SELECT user_id, count(*) AS address_count FROM homes GROUP BY ALL) USING (user_id)
GROUP BY ALL
