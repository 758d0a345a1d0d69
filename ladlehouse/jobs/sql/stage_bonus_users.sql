-- uses: cursors
SELECT *, max(id) OVER () AS new_cursor FROM bonussystem_users WHERE id > (SELECT c.bonussystem_users FROM cursors c)
