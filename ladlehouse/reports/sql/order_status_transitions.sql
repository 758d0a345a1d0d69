-- uses: order_rows
WITH versions AS (
    SELECT * FROM order_rows WHERE order_status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_key, update_ts ORDER BY staging_id DESC) = 1
),
steps AS (
    SELECT order_key, lag(order_status) OVER life AS from_status, order_status AS to_status,
           epoch_us(update_ts) - epoch_us(lag(update_ts) OVER life) AS micros
    FROM versions WINDOW life AS (PARTITION BY order_key ORDER BY update_ts)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_key) AS orders_count,
       sum(micros) / 1000000 / count(*) AS mean_seconds, max(micros) / 1000000 AS max_seconds
FROM steps
WHERE from_status IS NOT NULL
GROUP BY ALL
