-- uses: latest_orders, item_rows
SELECT order_key, user_id, restaurant_id, update_ts,
       coalesce(sum(amount) FILTER (WHERE product_id IS NOT NULL), 0)::DECIMAL(24,2) AS order_value,
       coalesce(sum(quantity * price), 0) AS unrounded_value
FROM latest_orders LEFT JOIN item_rows USING (staging_id)
WHERE order_status = 'CLOSED'
GROUP BY ALL
