-- uses: load_timestamps, settlement_report, courier_ledger
SELECT table_name, row_count, row_count AS distinct_ids, amount::DECIMAL(24,2) AS amount
FROM (
    SELECT 'fct_product_sales' AS table_name, count(*) AS row_count, coalesce(sum(total_sum), 0) AS amount
    FROM sale_rows
    UNION ALL SELECT 'dm_settlement_report', count(*), coalesce(sum(restaurant_reward_sum), 0) FROM settlement_report
    UNION ALL SELECT 'dm_courier_ledger', count(*), coalesce(sum(courier_reward_sum), 0) FROM courier_ledger
    UNION ALL SELECT 'dm_couriers', count(*), NULL FROM load_couriers
    UNION ALL SELECT 'dm_users', count(*), NULL FROM user_versions
    UNION ALL SELECT 'dm_restaurants', count(*), NULL FROM restaurant_versions
    UNION ALL SELECT 'dm_timestamps', count(*), NULL FROM load_timestamps
    UNION ALL SELECT 'dm_products', count(*), NULL FROM product_versions
    UNION ALL SELECT 'dm_deliveries', count(*), NULL FROM winning_deliveries
    UNION ALL SELECT 'dm_orders', count(*), NULL FROM winning_orders
)
