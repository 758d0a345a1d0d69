-- uses: payment_rows
SELECT time_bucket(INTERVAL 6 HOUR, ts) AS window_start, count(*) AS event_count,
       count(*) - count(doc) AS unreadable_count,
       count(doc) FILTER (WHERE event_type = 'bonus_transaction') AS transaction_count,
       round(coalesce(sum(paid), 0), 2)::DECIMAL(24,2) AS bonus_payment_sum,
       round(coalesce(sum(granted), 0), 2)::DECIMAL(24,2) AS bonus_grant_sum
FROM payloads
LEFT JOIN (SELECT staging_id AS id, sum(bonus_payment) AS paid, sum(bonus_grant) AS granted
    FROM payment_rows GROUP BY ALL) USING (id)
WHERE table_name = 'bonussystem_events'
GROUP BY ALL
