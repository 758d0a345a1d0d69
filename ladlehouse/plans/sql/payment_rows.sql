-- uses: transaction_rows
SELECT staging_id, line_index::INTEGER AS line_index, event_ts, order_key,
       if(json_type(entry, '$.product_id') = 'VARCHAR', entry ->> '$.product_id', NULL) AS product_id,
       try_cast(regexp_extract(entry ->> '$.bonus_payment', '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$')
           AS DECIMAL(24,10))
           AS bonus_payment,
       try_cast(regexp_extract(entry ->> '$.bonus_grant', '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$') AS DECIMAL(24,10))
           AS bonus_grant
FROM (SELECT *, unnest(payments) AS entry, generate_subscripts(payments, 1) - 1 AS line_index FROM transaction_rows)
