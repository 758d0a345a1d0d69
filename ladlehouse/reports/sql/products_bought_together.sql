-- uses: latest_orders, item_rows
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (
        SELECT DISTINCT order_key, product_id FROM latest_orders JOIN item_rows USING (staging_id)
        WHERE order_status = 'CLOSED' AND product_id IS NOT NULL
    )
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders, a.baskets AS a_orders,
       b.baskets AS b_orders, count(*) * (SELECT count(DISTINCT order_key) FROM members) / (a.baskets * b.baskets)
           AS lift
FROM members a JOIN members b ON a.order_key = b.order_key AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 3
