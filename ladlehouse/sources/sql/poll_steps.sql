-- Every offset that a poll's walk visits; `size` is null where there is no page.
WITH RECURSIVE good_pages AS (
    SELECT poll_id, endpoint, page_offset, response_id, body, try(json_array_length(body))::BIGINT AS size
    FROM source_api_responses
    WHERE http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\[')
    QUALIFY row_number() OVER (PARTITION BY poll_id, endpoint, page_offset ORDER BY response_id DESC) = 1
),
walk AS (
    SELECT poll_id, endpoint, min(page_offset) AS page_offset FROM source_api_responses GROUP BY ALL
    UNION ALL
    SELECT poll_id, endpoint, page_offset + 50 FROM walk JOIN good_pages USING (poll_id, endpoint, page_offset)
    WHERE size > 0
)
SELECT *, count(size) OVER poll = count(*) OVER poll AS is_complete
FROM walk LEFT JOIN good_pages USING (poll_id, endpoint, page_offset)
WINDOW poll AS (PARTITION BY poll_id, endpoint)
