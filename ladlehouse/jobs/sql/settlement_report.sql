-- uses: settlement_days
SELECT * EXCLUDE (rule) FROM settlement_days WHERE rule = 'current_menu' AND restaurant_reward_sum >= 0
