-- uses: payloads
SELECT id AS staging_id, object_id AS user_id, ts AS update_ts,
       if(json_type(doc, '$.name') = 'VARCHAR', doc ->> '$.name', NULL) AS user_name,
       if(json_type(doc, '$.login') = 'VARCHAR', doc ->> '$.login', NULL) AS user_login
FROM payloads
WHERE table_name = 'ordersystem_users' AND doc IS NOT NULL
