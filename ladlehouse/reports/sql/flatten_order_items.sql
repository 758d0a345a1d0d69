-- uses: item_rows
SELECT staging_id, item_index, order_key, user_id, restaurant_id, product_id, quantity,
       try_cast(round(price, 2) AS DECIMAL(14,2)) AS price, try_cast(amount AS DECIMAL(14,2)) AS total_sum
FROM order_rows JOIN item_rows USING (staging_id)
