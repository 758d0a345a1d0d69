-- uses: latest_orders, item_rows
SELECT restaurant_id, sales_month,
       row_number() OVER (PARTITION BY restaurant_id, sales_month ORDER BY revenue DESC, product_id)::INTEGER
           AS product_rank,
       product_id, units, revenue
FROM (
    SELECT restaurant_id, date_trunc('month', update_ts)::DATE AS sales_month, product_id,
           sum(quantity)::BIGINT AS units,
           sum(amount)::DECIMAL(24,2) AS revenue
    FROM latest_orders JOIN item_rows USING (staging_id)
    WHERE order_status = 'CLOSED' AND restaurant_id IS NOT NULL AND product_id IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
QUALIFY product_rank <= 3
