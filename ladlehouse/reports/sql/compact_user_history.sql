-- uses: user_versions
SELECT user_id, user_name, user_login, min(active_from) AS active_from, max(active_to) AS active_to,
       count(*) AS version_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY active_from)
              - row_number() OVER (PARTITION BY user_id, user_name, user_login ORDER BY active_from) AS run
    FROM user_versions
)
GROUP BY user_id, user_name, user_login, run
