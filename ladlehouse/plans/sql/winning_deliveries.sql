-- uses: delivery_rows, courier_rows
SELECT delivery_id, order_key, courier_id, address, round(rate, 3)::DECIMAL(4,3) AS courier_rate,
       round(tip, 5)::DECIMAL(19,5) AS tip_sum, update_ts AS delivery_ts
FROM delivery_rows
WHERE year(update_ts) BETWEEN 2022 AND 2499 AND address IS NOT NULL
  AND abs(round(rate, 3)) < 10 AND abs(round(tip, 5)) < 100000000000000
  AND courier_id IN (SELECT courier_id FROM courier_rows WHERE courier_name IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY update_ts DESC, staging_id DESC) = 1
