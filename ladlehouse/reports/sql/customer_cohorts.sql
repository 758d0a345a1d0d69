-- uses: latest_orders
WITH kept AS (
    SELECT user_id, date_trunc('month', update_ts)::DATE AS month,
           min(month) OVER (PARTITION BY user_id) AS cohort_month
    FROM latest_orders WHERE order_status = 'CLOSED' AND user_id IS NOT NULL AND year(update_ts) BETWEEN 2022 AND 2499
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
       count(DISTINCT user_id) AS active_users, count(*) AS orders_count, cohort_size,
       active_users / cohort_size AS retention
FROM kept JOIN (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM kept GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
