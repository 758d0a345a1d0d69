-- uses: user_rows
SELECT user_id, user_name, user_login, update_ts AS active_from,
       lead(update_ts) OVER (PARTITION BY user_id ORDER BY update_ts) AS next_from,
       strftime(coalesce(next_from - INTERVAL 1 SECOND, TIMESTAMP '5999-01-01'), '%Y-%m-%d %H:%M:%S.%f') AS active_to
FROM (
    SELECT * FROM user_rows WHERE user_name IS NOT NULL AND user_login IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, update_ts ORDER BY staging_id DESC) = 1
)
