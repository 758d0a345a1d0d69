-- uses: payloads
SELECT table_name, id, object_id, length(raw)::INTEGER AS payload_length,
       if(object_id IS NULL, NULL, count(doc) OVER (PARTITION BY table_name, object_id) = 0) AS object_lost
FROM payloads
WHERE id IS NOT NULL
QUALIFY doc IS NULL
