-- uses: item_rows, menu_rows, delivery_rows, payment_rows
WITH tested(rule_name, id, holds) AS (
    SELECT 'order_year', id, year(update_ts) BETWEEN 2022 AND 2499 FROM ordersystem_orders
    UNION ALL SELECT 'delivery_year', id, year(update_ts) BETWEEN 2022 AND 2499 FROM deliverysystem_deliveries
    UNION ALL SELECT 'menu_price', staging_id, price >= 0 FROM menu_rows
    UNION ALL SELECT 'item_price', staging_id, price >= 0 FROM item_rows
    UNION ALL SELECT 'item_quantity', staging_id, quantity >= 0 FROM item_rows
    UNION ALL SELECT 'bonus_payment', staging_id, bonus_payment >= 0 FROM payment_rows
    UNION ALL SELECT 'bonus_grant', staging_id, bonus_grant >= 0 FROM payment_rows
    UNION ALL SELECT 'delivery_rate', staging_id, abs(rate) < 9.9995 FROM delivery_rows
    UNION ALL SELECT unnest(['order_year', 'delivery_year', 'menu_price', 'item_price', 'item_quantity',
                             'bonus_payment', 'bonus_grant', 'delivery_rate']), NULL, NULL
)
SELECT rule_name, count(holds) AS checked, count(*) FILTER (WHERE NOT holds) AS violations,
       count(DISTINCT id) FILTER (WHERE NOT holds) AS violating_rows, min(id) FILTER (WHERE NOT holds) AS first_id
FROM tested
GROUP BY ALL
