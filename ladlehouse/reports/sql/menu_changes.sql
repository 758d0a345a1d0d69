-- uses: product_versions
SELECT restaurant_id, changed_at, product_id,
       CASE WHEN old_name IS NULL THEN 'added' WHEN new_name IS NULL THEN 'removed'
            WHEN old_price != new_price THEN 'repriced' WHEN old_name != new_name THEN 'renamed' END AS change_kind,
       old_name, new_name, old_price, new_price
FROM (
    SELECT restaurant_id, r.next_from AS changed_at, product_id, product_name AS old_name, product_price AS old_price
    FROM product_versions JOIN restaurant_versions r USING (restaurant_id, active_from) WHERE r.next_from IS NOT NULL
) FULL JOIN (
    SELECT restaurant_id, active_from AS changed_at, product_id, product_name AS new_name, product_price AS new_price
    FROM product_versions
) USING (restaurant_id, changed_at, product_id)
WHERE change_kind IS NOT NULL
