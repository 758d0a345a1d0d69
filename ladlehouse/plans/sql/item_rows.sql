-- uses: order_rows
SELECT staging_id, item_index::INTEGER AS item_index,
       if(json_type(entry, '$.id') = 'VARCHAR', entry ->> '$.id', NULL) AS product_id,
       try_cast(regexp_extract(entry ->> '$.quantity', '^-?(0|[1-9]\d*)$') AS INTEGER) AS quantity,
       try_cast(regexp_extract(entry ->> '$.price', '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$') AS DECIMAL(24,10))
           AS price,
       round(quantity * price, 2) AS amount
FROM (SELECT staging_id, unnest(items) AS entry, generate_subscripts(items, 1) - 1 AS item_index FROM order_rows)
