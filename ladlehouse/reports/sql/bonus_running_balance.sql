-- uses: payment_rows, latest_orders
WITH lines AS (
    SELECT * FROM payment_rows WHERE product_id IS NOT NULL AND bonus_payment IS NOT NULL AND bonus_grant IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_key, product_id ORDER BY staging_id DESC, line_index DESC) = 1
),
days AS (
    SELECT user_id, event_ts::DATE AS balance_date, sum(round(bonus_grant, 2))::DECIMAL(24,2) AS granted,
           sum(round(bonus_payment, 2))::DECIMAL(24,2) AS spent
    FROM lines JOIN latest_orders USING (order_key) WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(granted - spent) OVER (PARTITION BY user_id ORDER BY balance_date))::DECIMAL(24,2) AS balance FROM days
