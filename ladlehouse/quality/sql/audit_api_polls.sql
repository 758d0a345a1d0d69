-- uses: poll_steps
SELECT *
FROM (
    SELECT poll_id, endpoint, count(*) AS responses,
           count(*) - count(*) FILTER (WHERE http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\['))
               AS failed_responses
    FROM source_api_responses GROUP BY ALL
) JOIN (
    SELECT poll_id, endpoint, count(*) - 1 AS pages_read, coalesce(sum(size), 0)::BIGINT AS records_read, is_complete,
           max(page_offset) AS stop_offset
    FROM poll_steps GROUP BY ALL
) USING (poll_id, endpoint)
