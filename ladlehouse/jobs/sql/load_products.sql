-- Without the surrogate, whose values are open.
-- uses: product_versions
SELECT product_id, restaurant_id, product_name, product_price, active_from, active_to FROM product_versions
