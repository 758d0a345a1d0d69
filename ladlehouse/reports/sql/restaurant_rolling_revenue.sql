-- uses: closed_order_values
WITH kept AS (
    SELECT restaurant_id, update_ts::DATE AS sales_date, order_value FROM closed_order_values
    WHERE restaurant_id IS NOT NULL AND year(update_ts) BETWEEN 2022 AND 2499
),
days AS (
    SELECT restaurant_id, sales_date, count(order_value) AS orders_count,
           coalesce(sum(order_value), 0)::DECIMAL(24,2) AS revenue
    FROM (
        SELECT restaurant_id, unnest(generate_series(min(sales_date), max(sales_date), INTERVAL 1 DAY))::DATE
            AS sales_date
        FROM kept GROUP BY restaurant_id
    ) LEFT JOIN kept USING (restaurant_id, sales_date)
    GROUP BY ALL
)
SELECT *, (sum(revenue) OVER (PARTITION BY restaurant_id ORDER BY sales_date ROWS 6 PRECEDING))::DECIMAL(24,2)
    AS revenue_7d
FROM days
