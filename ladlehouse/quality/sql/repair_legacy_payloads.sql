-- Without the repaired text, whose layout is open.
-- uses: rewritten_payloads
SELECT table_name, id, text_form,
       if(text_form = 'broken', NULL, list_unique(try(json_keys(literal))))::INTEGER AS key_count
FROM rewritten_payloads
