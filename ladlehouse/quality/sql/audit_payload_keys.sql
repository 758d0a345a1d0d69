-- uses: payloads
WITH members AS (
    SELECT table_name, id, readable, unnest(json_keys(doc)) AS key_name, unnest(json_type(doc, '$.*')) AS kind
    FROM (SELECT *, count(doc) OVER (PARTITION BY table_name) AS readable FROM payloads WHERE id IS NOT NULL)
)
SELECT table_name, key_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS value_type,
       count(*) AS row_count, min(id) AS first_id, max(id) AS last_id, count(*) / max(readable) AS share
FROM members
GROUP BY ALL
