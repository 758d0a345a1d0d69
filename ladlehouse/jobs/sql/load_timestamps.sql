-- Without the surrogate, whose values are open.
SELECT ts, year(ts)::SMALLINT AS year, month(ts)::SMALLINT AS month, day(ts)::SMALLINT AS day, ts::DATE AS date,
       strftime(ts, '%H:%M:%S.%f') AS time
FROM (SELECT update_ts AS ts FROM ordersystem_orders UNION SELECT update_ts FROM deliverysystem_deliveries)
WHERE year(ts) BETWEEN 2022 AND 2499
