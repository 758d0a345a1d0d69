-- uses: settlement_days, ledger_months
SELECT 'settlement' AS mart_name, restaurant_id AS party_id, settlement_date AS period_start,
       'restaurant_reward_sum' AS column_name, restaurant_reward_sum::DECIMAL(19,5) AS bad_value, orders_count,
       orders_total_sum
FROM settlement_days
WHERE rule = 'current_menu' AND restaurant_reward_sum < 0
UNION ALL
SELECT 'ledger', courier_id, make_date(settlement_year, settlement_month, 1),
       if(value IS NULL, 'missing_' || name, name), value::DECIMAL(19,5), orders_count, orders_total_sum
FROM (
    SELECT *, unnest(['rate_avg', 'courier_tips_sum', 'courier_reward_sum']) AS name,
           unnest([rate_avg, courier_tips_sum, courier_reward_sum]) AS value
    FROM ledger_months
)
WHERE value IS NULL OR value < 0 OR (name = 'rate_avg' AND value = 0)
