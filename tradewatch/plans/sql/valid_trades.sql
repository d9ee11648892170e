-- uses: judged_trades
SELECT * FROM judged_trades WHERE len(failed_rules) = 0
