-- uses: payloads
WITH rewritten AS (
    SELECT *, array_to_string(list_transform(json_tokens, lambda token: CASE
        WHEN token[1] = '"' THEN replace(replace(token, '\\', '\u005c'), '\x', '\u00')
        ELSE replace(replace(regexp_replace(token, 'None|nan', 'null', 'g'), 'True', 'true'), 'False', 'false') END),
            '') AS literal
    FROM payloads WHERE object_id IS NOT NULL
)
SELECT table_name, id, literal,
       CASE WHEN doc = raw THEN 'json' WHEN doc IS NOT NULL THEN 'quoted'
            WHEN json_valid(literal) AND regexp_matches(literal, '^\s*\{')
                 AND NOT regexp_matches(skeleton, 'NaN|[Ii]nf|,\s*[\]}]') THEN 'literal'
            ELSE 'broken' END AS text_form
FROM rewritten
