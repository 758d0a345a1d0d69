-- uses: latest_orders, item_rows, product_versions
SELECT order_key, item_index, i.product_id, round(price, 2)::DECIMAL(24,2) AS charged_price,
       active_from AS version_from,
       product_price AS menu_price, (charged_price - menu_price)::DECIMAL(24,2) AS price_gap
FROM (SELECT * FROM latest_orders JOIN item_rows USING (staging_id) WHERE product_id IS NOT NULL
    AND price IS NOT NULL) i
ASOF LEFT JOIN product_versions p ON p.product_id = i.product_id AND i.update_ts >= p.active_from
