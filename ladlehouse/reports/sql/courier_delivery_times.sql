-- uses: latest_deliveries
WITH timed AS (
    SELECT courier_id, date_trunc('month', update_ts)::DATE AS delivery_month,
           (epoch_us(update_ts) - epoch_us(placed_ts)) // 1000000 AS seconds
    FROM latest_deliveries
    JOIN (SELECT object_id AS order_key, min(update_ts) AS placed_ts FROM ordersystem_orders GROUP BY ALL)
        USING (order_key)
    WHERE courier_id IS NOT NULL AND update_ts >= placed_ts
)
SELECT courier_id, delivery_month, count(*) AS deliveries,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
       list(seconds ORDER BY seconds)[(9 * count(*) + 9) // 10] AS p90_seconds,
       max(seconds) AS max_seconds, count(*) FILTER (WHERE seconds > 3600) AS slow_deliveries
FROM timed
GROUP BY courier_id, delivery_month
