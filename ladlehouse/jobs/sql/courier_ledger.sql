-- uses: ledger_months
SELECT * FROM ledger_months WHERE rate_avg > 0 AND courier_tips_sum >= 0 AND courier_reward_sum >= 0
