-- uses: settlement_report, courier_ledger
WITH traced AS (
    SELECT order_date, total_sum, order_status = 'CLOSED' AS closed, on_menu,
           (restaurant_id, order_date) IN (SELECT (restaurant_id, settlement_date) FROM settlement_report) AS settled,
           (courier_id, year(order_date)::INTEGER, month(order_date)::INTEGER)
               IN (SELECT (courier_id, settlement_year, settlement_month) FROM courier_ledger) AS in_ledger
    FROM sale_rows
)
SELECT date_trunc('month', order_date)::DATE AS order_month,
       sum(total_sum)::DECIMAL(24,2) AS fact_total,
       sum(if(NOT closed, total_sum, 0))::DECIMAL(24,2) AS not_closed_total,
       sum(if(closed AND NOT on_menu, total_sum, 0))::DECIMAL(24,2) AS off_menu_total,
       sum(if(closed AND on_menu AND NOT settled, total_sum, 0))::DECIMAL(24,2) AS settlement_rejected_total,
       sum(if(closed AND on_menu AND settled, total_sum, 0))::DECIMAL(24,2) AS settlement_total,
       sum(if(NOT in_ledger, total_sum, 0))::DECIMAL(24,2) AS ledger_rejected_total,
       sum(if(in_ledger, total_sum, 0))::DECIMAL(24,2) AS ledger_total
FROM traced
GROUP BY ALL
