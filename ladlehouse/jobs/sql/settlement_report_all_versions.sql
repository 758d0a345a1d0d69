-- uses: settlement_days
SELECT * EXCLUDE (rule) FROM settlement_days WHERE rule = 'all_versions' AND restaurant_reward_sum >= 0
