-- uses: refresh_restart_after_stop
SELECT call_number::INTEGER AS call_number, table_name, if(call_number = 1, 0, loaded.row_count) AS row_count,
       (sum(if(call_number BETWEEN 2 AND 11, loaded.row_count, 0)) OVER (ORDER BY call_number))::BIGINT
           AS warehouse_rows,
       amount
FROM (
    SELECT unnest(names) AS table_name, generate_subscripts(names, 1) AS call_number
    FROM (SELECT ['dm_orders', 'dm_couriers', 'dm_users', 'dm_restaurants', 'dm_timestamps', 'dm_products',
                  'dm_deliveries', 'dm_orders', 'fct_product_sales', 'dm_settlement_report', 'dm_courier_ledger',
                  'fct_product_sales'] AS names)
)
JOIN refresh_restart_after_stop AS loaded USING (table_name)
