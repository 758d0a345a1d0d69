-- Without the surrogate, whose values are open.
-- uses: restaurant_versions
SELECT restaurant_id, restaurant_name, active_from, active_to FROM restaurant_versions
