-- uses: restaurant_rows
SELECT staging_id, restaurant_id, restaurant_name, update_ts AS active_from,
       lead(update_ts) OVER (PARTITION BY restaurant_id ORDER BY update_ts) AS next_from,
       strftime(coalesce(next_from - INTERVAL 1 SECOND, TIMESTAMP '5999-01-01'), '%Y-%m-%d %H:%M:%S.%f') AS active_to
FROM (
    SELECT * FROM restaurant_rows WHERE restaurant_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY restaurant_id, update_ts ORDER BY staging_id DESC) = 1
)
