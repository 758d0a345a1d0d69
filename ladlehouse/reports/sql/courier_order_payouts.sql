-- uses: paid_orders
SELECT order_key, courier_id, settlement_year, settlement_month, order_total::DECIMAL(14,2) AS order_total, rate_avg,
       payout_percent, payout_floor, payout_floor > share AS floor_applied, round(payout, 2)::DECIMAL(14,2) AS payout
FROM paid_orders
