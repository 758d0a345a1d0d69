-- Settlement rows before any is rejected, under both rules.
-- uses: sale_rows
SELECT rule, restaurant_id, restaurant_name, order_date AS settlement_date,
       count(DISTINCT order_key)::INTEGER AS orders_count,
       sum(total_sum)::DECIMAL(14,2) AS orders_total_sum,
       sum(bonus_payment)::DECIMAL(14,2) AS orders_bonus_payment_sum,
       sum(bonus_grant)::DECIMAL(14,2) AS orders_bonus_granted_sum,
       round(sum(total_sum * 0.25), 2)::DECIMAL(14,2) AS order_processing_fee,
       round(sum(total_sum * 0.75 - bonus_payment), 2)::DECIMAL(14,2) AS restaurant_reward_sum
FROM (SELECT 'all_versions' AS rule, * FROM sale_rows UNION ALL SELECT 'current_menu', * FROM sale_rows WHERE on_menu)
WHERE order_status = 'CLOSED'
GROUP BY ALL
