-- uses: delivery_rows
SELECT * FROM delivery_rows
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY update_ts DESC, staging_id DESC) = 1
