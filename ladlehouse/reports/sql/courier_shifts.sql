-- uses: latest_deliveries
WITH gapped AS (
    SELECT *, lag(update_ts) OVER (PARTITION BY courier_id ORDER BY update_ts) + INTERVAL 4 HOUR < update_ts
        AS after_break
    FROM latest_deliveries WHERE courier_id IS NOT NULL
)
SELECT courier_id, min(update_ts) AS shift_start, max(update_ts) AS shift_end, count(*) AS deliveries,
       round(coalesce(sum(tip), 0), 2)::DECIMAL(24,2) AS tips
FROM (SELECT *, count(*) FILTER (WHERE after_break) OVER (PARTITION BY courier_id ORDER BY update_ts) AS shift
    FROM gapped)
GROUP BY courier_id, shift
