-- uses: payloads
SELECT id AS staging_id, object_id AS delivery_id, ts AS update_ts,
       if(json_type(doc, '$.order_id') = 'VARCHAR', doc ->> '$.order_id', NULL) AS order_key,
       if(json_type(doc, '$.courier_id') = 'VARCHAR', doc ->> '$.courier_id', NULL) AS courier_id,
       if(json_type(doc, '$.address') = 'VARCHAR', doc ->> '$.address', NULL) AS address,
       try_cast(regexp_extract(doc ->> '$.rate', '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$') AS DECIMAL(24,10))
           AS rate,
       try_cast(regexp_extract(doc ->> '$.tip_sum', '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$') AS DECIMAL(24,10))
           AS tip
FROM payloads
WHERE table_name = 'deliverysystem_deliveries' AND doc IS NOT NULL
