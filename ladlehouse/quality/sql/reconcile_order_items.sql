-- uses: item_matches
SELECT date_trunc('month', order_ts)::DATE AS order_month, outcome, count(*) AS item_count,
       count(DISTINCT order_key) AS orders_count, coalesce(sum(amount), 0)::DECIMAL(24,2) AS item_total
FROM item_matches
GROUP BY ALL
