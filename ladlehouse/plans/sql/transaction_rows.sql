-- uses: payloads
SELECT id AS staging_id, ts AS event_ts,
       if(json_type(doc, '$.order_id') = 'VARCHAR', doc ->> '$.order_id', NULL) AS order_key,
       json_extract(doc, '$.product_payments[*]') AS payments
FROM payloads
WHERE event_type = 'bonus_transaction' AND doc IS NOT NULL
