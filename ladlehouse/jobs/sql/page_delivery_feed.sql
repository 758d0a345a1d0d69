SELECT place // 50 * 50 AS page_offset, count(*)::INTEGER AS row_count,
       arg_min(id, place) AS first_id, arg_min(update_ts, place) AS first_ts,
       arg_max(id, place) AS last_id, arg_max(update_ts, place) AS last_ts
FROM (SELECT id, update_ts, row_number() OVER (ORDER BY update_ts, id) - 1 AS place FROM deliverysystem_deliveries)
GROUP BY ALL
