-- Every staged payload and export line, with `doc` as standard JSON if it is readable.
WITH raw AS (
    SELECT 'ordersystem_users' AS table_name, id, object_id, update_ts AS ts, NULL AS event_type, object_value AS raw
    FROM ordersystem_users
    UNION ALL SELECT 'ordersystem_restaurants', id, object_id, update_ts, NULL, object_value
        FROM ordersystem_restaurants
    UNION ALL SELECT 'ordersystem_orders', id, object_id, update_ts, NULL, object_value FROM ordersystem_orders
    UNION ALL SELECT 'deliverysystem_couriers', id, object_id, NULL, NULL, object_value FROM deliverysystem_couriers
    UNION ALL SELECT 'deliverysystem_deliveries', id, object_id, update_ts, NULL, object_value
        FROM deliverysystem_deliveries
    UNION ALL SELECT 'bonussystem_events', id, NULL, event_ts, event_type, event_value FROM bonussystem_events
    UNION ALL SELECT 'export_' || collection_name, NULL, NULL, NULL, NULL, line_text FROM source_export_lines
),
tokenized AS (
    SELECT *, regexp_extract_all(raw, $$(?s)"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|[^"']+|["']$$) AS tokens FROM raw
),
requoted AS (
    SELECT *,
           list_transform(tokens, lambda token: CASE
               WHEN token LIKE $$'%'$$ THEN '"' || replace(replace(replace(replace(
                   token[2:-2], '\\', '\u005c'), $$\'$$, $$'$$), '\"', '"'), '"', '\"') || '"'
               ELSE token END) AS json_tokens,
           array_to_string(list_transform(tokens, lambda token: if(token[1] IN ('"', $$'$$), '""', token)), '')
               AS skeleton
    FROM tokenized
)
SELECT table_name, id, object_id, ts, event_type, raw, json_tokens, skeleton,
       array_to_string(json_tokens, '') AS text,
       -- DuckDB would also accept trailing commas and non-finite numbers.
       CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{')
           AND NOT regexp_matches(skeleton, '(?i)nan|inf|,\s*[\]}]')
            THEN text END AS doc
FROM requoted
