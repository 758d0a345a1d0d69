-- uses: closed_order_values
WITH accounts AS (
    SELECT id AS account_id, order_user_id AS user_id, coalesce(sum(order_value), 0)::DECIMAL(24,2) AS spend
    FROM bonussystem_users LEFT JOIN closed_order_values v ON v.user_id = order_user_id GROUP BY ALL
)
SELECT accounts.*, name AS rank_name, bonus_percent,
       ((SELECT min(min_payment_threshold) FROM bonussystem_ranks
           WHERE min_payment_threshold > spend) - spend)::DECIMAL(19,5)
           AS to_next_rank
FROM accounts LEFT JOIN bonussystem_ranks r ON r.min_payment_threshold <= spend
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY r.min_payment_threshold DESC, r.id DESC) = 1
