-- uses: settlement_report_all_versions
SELECT scope, if(scope = 'company', '', party) AS restaurant_id, period, count(*) AS settlement_rows,
       sum(orders_count)::BIGINT AS orders_count, sum(orders_total_sum)::DECIMAL(24,2) AS orders_total_sum,
       sum(order_processing_fee)::DECIMAL(24,2) AS order_processing_fee,
       sum(restaurant_reward_sum)::DECIMAL(24,2) AS restaurant_reward_sum
FROM (
    SELECT *, unnest([strftime(settlement_date, '%Y-%m'), strftime(settlement_date, '%Y'), 'all']) AS period
    FROM (SELECT * RENAME (restaurant_id AS party), unnest(['restaurant', 'company']) AS scope
        FROM settlement_report_all_versions)
)
GROUP BY ALL
