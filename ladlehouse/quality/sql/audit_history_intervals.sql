-- uses: user_versions, product_versions
SELECT dimension_name, natural_key, active_from, 'inverted' AS finding, next_from AS related_from
FROM (
    SELECT 'user' AS dimension_name, user_id AS natural_key, active_from, next_from FROM user_versions
    UNION ALL SELECT 'restaurant', restaurant_id, active_from, next_from FROM restaurant_versions
    UNION ALL SELECT 'product', product_id, active_from, next_from FROM product_versions
)
WHERE coalesce(next_from - INTERVAL 1 SECOND, TIMESTAMP '5999-01-01') < active_from
UNION ALL
SELECT 'product', p.product_id, p.active_from, 'moved', earlier.active_from
FROM product_versions p
JOIN product_versions earlier ON earlier.product_id = p.product_id AND earlier.next_from = p.active_from
WHERE earlier.restaurant_id != p.restaurant_id
UNION ALL
SELECT 'product', product_id, p.active_from, 'off_menu', r.active_from
FROM product_versions p JOIN restaurant_versions r USING (restaurant_id)
WHERE p.next_from IS NULL AND r.next_from IS NULL AND p.active_from < r.active_from
