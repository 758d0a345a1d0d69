-- uses: cursors
SELECT *, max(id) OVER () AS new_cursor FROM bonussystem_events WHERE id > (SELECT c.bonussystem_events FROM cursors c)
