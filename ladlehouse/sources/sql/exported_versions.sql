-- uses: payloads
SELECT DISTINCT table_name,
       if(json_type(doc, '$._id."$oid"') = 'VARCHAR', doc ->> '$._id."$oid"', NULL) AS exported_id,
       try_cast(regexp_extract(doc ->> '$.update_ts."$date"', '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?)Z$', 1)
           AS TIMESTAMP)
           AS update_ts
FROM payloads
WHERE table_name IN ('export_users', 'export_restaurants') AND exported_id IS NOT NULL
