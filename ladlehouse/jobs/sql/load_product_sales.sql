-- Without the surrogate, whose values are open.
-- uses: sale_rows
SELECT order_key, product_id, delivery_id, quantity, price, total_sum, bonus_payment, bonus_grant FROM sale_rows
