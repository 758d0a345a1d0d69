-- uses: payloads
SELECT id AS staging_id, object_id AS order_key, ts AS update_ts,
       if(json_type(doc, '$.user.id') = 'VARCHAR', doc ->> '$.user.id', NULL) AS user_id,
       if(json_type(doc, '$.restaurant.id') = 'VARCHAR', doc ->> '$.restaurant.id', NULL) AS restaurant_id,
       if(json_type(doc, '$.final_status') = 'VARCHAR', doc ->> '$.final_status', NULL) AS order_status,
       json_extract(doc, '$.order_items[*]') AS items
FROM payloads
WHERE table_name = 'ordersystem_orders' AND doc IS NOT NULL
