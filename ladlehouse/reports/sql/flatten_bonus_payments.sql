-- uses: payment_rows
SELECT staging_id AS event_id, line_index, event_ts, order_key, product_id,
       try_cast(round(bonus_payment, 2) AS DECIMAL(14,2)) AS bonus_payment,
       try_cast(round(bonus_grant, 2) AS DECIMAL(14,2)) AS bonus_grant
FROM payment_rows
