-- uses: payloads
SELECT id AS staging_id, object_id AS restaurant_id, ts AS update_ts,
       if(json_type(doc, '$.name') = 'VARCHAR', doc ->> '$.name', NULL) AS restaurant_name,
       json_extract(doc, '$.menu[*]') AS menu
FROM payloads
WHERE table_name = 'ordersystem_restaurants' AND doc IS NOT NULL
