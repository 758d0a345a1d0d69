-- uses: courier_rows
SELECT row_number() OVER (ORDER BY min(staging_id)) AS id, courier_id, arg_min(courier_name, staging_id) AS courier_name
FROM courier_rows
WHERE courier_rows.courier_name IS NOT NULL
GROUP BY courier_id
