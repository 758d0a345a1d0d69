-- uses: load_users
SELECT * FROM load_users
