-- Ledger rows before any is rejected. A single tip may be too large for the ledger's columns, which are then null.
-- uses: paid_orders, load_couriers
SELECT courier_id, id::VARCHAR AS courier_ref, courier_name, settlement_year, settlement_month,
       count(*)::INTEGER AS orders_count,
       sum(order_total)::DECIMAL(14,2) AS orders_total_sum,
       rate_avg,
       round(sum(order_total * 0.25), 2)::DECIMAL(14,2) AS order_processing_fee,
       round(sum(payout), 2)::DECIMAL(14,2) AS courier_order_sum,
       try_cast(round(sum(tip_sum), 2) AS DECIMAL(14,2)) AS courier_tips_sum,
       try_cast(round(sum(payout + tip_sum * 0.95), 2) AS DECIMAL(14,2)) AS courier_reward_sum
FROM paid_orders JOIN load_couriers USING (courier_id)
GROUP BY ALL
