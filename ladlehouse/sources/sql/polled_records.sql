-- uses: poll_steps
SELECT endpoint, response_id, unnest(records) AS record,
       page_offset + generate_subscripts(records, 1) - 1 AS list_position
FROM (SELECT *, json_extract(body, '$[*]') AS records FROM poll_steps WHERE is_complete)
