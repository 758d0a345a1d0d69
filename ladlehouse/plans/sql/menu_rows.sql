-- uses: restaurant_rows
SELECT staging_id, entry_index,
       if(json_type(entry, '$._id') = 'VARCHAR', entry ->> '$._id', NULL) AS product_id,
       if(json_type(entry, '$.name') = 'VARCHAR', entry ->> '$.name', NULL) AS product_name,
       try_cast(regexp_extract(entry ->> '$.price', '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$') AS DECIMAL(24,10))
           AS price
FROM (SELECT staging_id, unnest(menu) AS entry, generate_subscripts(menu, 1) - 1 AS entry_index FROM restaurant_rows)
