-- Without the surrogate, whose values are open.
-- uses: user_versions
SELECT user_id, user_name, user_login, active_from, active_to FROM user_versions
