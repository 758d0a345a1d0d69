-- uses: order_rows
SELECT * FROM order_rows
QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY update_ts DESC, staging_id DESC) = 1
