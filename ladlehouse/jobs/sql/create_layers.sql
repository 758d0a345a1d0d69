SELECT 'stg' AS layer, 'bonussystem_users' AS table_name, count(*) AS row_count FROM bonussystem_users
UNION ALL SELECT 'stg', 'bonussystem_ranks', count(*) FROM bonussystem_ranks
UNION ALL SELECT 'stg', 'bonussystem_events', count(*) FROM bonussystem_events
UNION ALL SELECT 'stg', 'ordersystem_users', count(*) FROM ordersystem_users
UNION ALL SELECT 'stg', 'ordersystem_restaurants', count(*) FROM ordersystem_restaurants
UNION ALL SELECT 'stg', 'ordersystem_orders', count(*) FROM ordersystem_orders
UNION ALL SELECT 'stg', 'deliverysystem_couriers', count(*) FROM deliverysystem_couriers
UNION ALL SELECT 'stg', 'deliverysystem_deliveries', count(*) FROM deliverysystem_deliveries
UNION ALL SELECT 'stg', 'cut_param', count(*) FROM cut_param WHERE NOT regexp_matches(table_name, '^(dm|fct)_')
UNION ALL SELECT 'dds', 'cut_param', count(*) FROM cut_param WHERE regexp_matches(table_name, '^(dm|fct)_')
UNION ALL SELECT 'dds', unnest(['dm_couriers', 'dm_users', 'dm_restaurants', 'dm_timestamps', 'dm_products',
                                'dm_deliveries', 'dm_orders', 'fct_product_sales']), 0
UNION ALL SELECT 'cdm', unnest(['dm_settlement_report', 'dm_courier_ledger']), 0
