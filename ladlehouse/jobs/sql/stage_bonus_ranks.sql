-- uses: cursors
SELECT *, max(id) OVER () AS new_cursor FROM bonussystem_ranks WHERE id > (SELECT c.bonussystem_ranks FROM cursors c)
