-- The facts, each with its delivery and with the open version of its product.
-- uses: item_matches
SELECT m.order_key, m.product_id, m.delivery_id, quantity, round(price, 2)::DECIMAL(14,2) AS price,
       amount::DECIMAL(14,2) AS total_sum, round(paid, 2)::DECIMAL(14,2) AS bonus_payment,
       round(granted, 2)::DECIMAL(14,2) AS bonus_grant, order_ts::DATE AS order_date, order_status, user_login,
       product_name, p.restaurant_id, p.restaurant_name AS listing_name, r.restaurant_name,
       p.active_from = r.active_from AS on_menu, courier_id, courier_rate, tip_sum, delivery_ts
FROM item_matches m
JOIN product_versions p ON p.product_id = m.product_id AND p.next_from IS NULL
JOIN restaurant_versions r ON r.restaurant_id = p.restaurant_id AND r.next_from IS NULL
JOIN winning_deliveries d ON d.delivery_id = m.delivery_id
WHERE outcome = 'loaded'
