-- uses: settlement_report, courier_ledger
SELECT 'settlement' AS mart_name, restaurant_id AS party_id, restaurant_name AS party_name,
       settlement_date AS period_start, orders_count, orders_total_sum, orders_bonus_payment_sum,
       orders_bonus_granted_sum, order_processing_fee, NULL AS rate_avg, NULL AS courier_order_sum,
       NULL AS courier_tips_sum, restaurant_reward_sum AS reward_sum
FROM settlement_report
UNION ALL
SELECT 'ledger', courier_id, courier_name, make_date(settlement_year, settlement_month, 1), orders_count,
       orders_total_sum, NULL, NULL, order_processing_fee, rate_avg, courier_order_sum, courier_tips_sum,
       courier_reward_sum
FROM courier_ledger
