-- One row with the position of each cursor that a job starts from.
SELECT coalesce(max(cut_param) FILTER (WHERE table_name = 'bonussystem_users'), 0) AS bonussystem_users,
       coalesce(max(cut_param) FILTER (WHERE table_name = 'bonussystem_ranks'), 0) AS bonussystem_ranks,
       coalesce(max(cut_param) FILTER (WHERE table_name = 'bonussystem_events'), 0) AS bonussystem_events,
       coalesce(max(cut_param) FILTER (WHERE table_name = 'ordersystem_users'), 0) AS ordersystem_users,
       coalesce(max(cut_param) FILTER (WHERE table_name = 'ordersystem_restaurants'), 0) AS ordersystem_restaurants,
       coalesce(max(cut_param) FILTER (WHERE table_name = 'ordersystem_orders'), 0) AS ordersystem_orders,
       coalesce(max(cut_param) FILTER (WHERE table_name = 'deliverysystem_couriers'), 0) AS deliverysystem_couriers,
       coalesce(max(cut_param) FILTER (WHERE table_name = 'deliverysystem_deliveries'), 0) AS deliverysystem_deliveries,
       coalesce(max(cut_param) FILTER (WHERE table_name = 'dm_users'), 0) AS dm_users,
       coalesce(max(cut_param) FILTER (WHERE table_name = 'dm_restaurants'), 0) AS dm_restaurants,
       coalesce(max(cut_param) FILTER (WHERE table_name = 'dm_products'), 0) AS dm_products,
       coalesce(max(cut_param) FILTER (WHERE table_name = 'dm_orders'), 0) AS dm_orders,
       coalesce(max(cut_param) FILTER (WHERE table_name = 'dm_deliveries'), 0) AS dm_deliveries,
       coalesce(max(cut_param) FILTER (WHERE table_name = 'fct_product_sales'), 0) AS fct_product_sales
FROM cut_param
