-- Each order's unrounded pay. The mean rating is rounded in whole thousandths, as DuckDB would average in doubles.
-- uses: sale_rows
WITH totals AS (
    SELECT order_key, courier_id, year(order_date)::INTEGER AS settlement_year,
           month(order_date)::INTEGER AS settlement_month, courier_rate, tip_sum,
           sum(total_sum)::DECIMAL(24,2) AS order_total
    FROM sale_rows GROUP BY ALL
),
rated AS (
    SELECT *, count(*) OVER monthly AS n, (sum(courier_rate) OVER monthly * 1000)::BIGINT AS thousandths
    FROM totals WINDOW monthly AS (PARTITION BY courier_id, settlement_year, settlement_month)
)
SELECT *, (sign(thousandths) * ((2 * abs(thousandths) + n) // (2 * n)) * 0.001)::DECIMAL(4,3) AS rate_avg,
       CASE WHEN thousandths < 4000 * n THEN 1 WHEN thousandths < 4500 * n THEN 2
            WHEN thousandths < 4900 * n THEN 3 ELSE 4 END AS tier,
       [5, 7, 8, 10][tier] AS payout_percent,
       [100, 150, 175, 200][tier] AS payout_floor,
       order_total * payout_percent * 0.01 AS share,
       greatest(share, payout_floor)::DECIMAL(28,4) AS payout
FROM rated
