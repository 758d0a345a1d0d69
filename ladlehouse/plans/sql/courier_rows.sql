-- uses: payloads
SELECT id AS staging_id, object_id AS courier_id,
       if(json_type(doc, '$.name') = 'VARCHAR', doc ->> '$.name', NULL) AS courier_name
FROM payloads
WHERE table_name = 'deliverysystem_couriers' AND doc IS NOT NULL
