-- uses: winning_orders, item_rows, winning_deliveries, payment_rows, product_versions
SELECT *, CASE
    WHEN product_id IS NULL OR product_id NOT IN (SELECT product_id FROM product_versions) THEN 'unknown_product'
    WHEN count(*) OVER (PARTITION BY order_key, product_id) > 1 THEN 'repeated_product'
    WHEN deliveries IS NULL THEN 'no_delivery'
    WHEN deliveries > 1 THEN 'several_deliveries'
    WHEN lines IS NULL THEN 'no_bonus_line'
    WHEN lines > 1 THEN 'several_bonus_lines'
    WHEN quantity >= 0 AND price >= 0 AND paid >= 0 AND granted >= 0
         AND greatest(round(price, 2), amount, round(paid, 2), round(granted, 2)) < 1000000000000 THEN 'loaded'
    ELSE 'bad_amount' END AS outcome
FROM winning_orders
JOIN item_rows USING (staging_id)
LEFT JOIN (
    SELECT order_key, count(*) AS deliveries, any_value(delivery_id) AS delivery_id FROM winning_deliveries GROUP BY ALL
) USING (order_key)
LEFT JOIN (
    SELECT order_key, product_id, count(*) AS lines, any_value(bonus_payment) AS paid, any_value(bonus_grant) AS granted
    FROM payment_rows GROUP BY ALL
) USING (order_key, product_id)
