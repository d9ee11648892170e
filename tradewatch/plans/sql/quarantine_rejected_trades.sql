-- uses: judged_trades
SELECT line_id, symbol, price_text AS price, volume_text AS volume, side,
    "timestamp" AS timestamp_text, failed_rules, failed_rules[1] AS first_rule
FROM judged_trades
WHERE len(failed_rules) > 0
