-- uses: judged_trades
SELECT line_id, symbol, price, volume, side, "timestamp", ts,
    len(failed_rules) > 0 AS newly_accepted
FROM judged_trades JOIN products USING (symbol)
WHERE list_has_all(['symbol'], failed_rules) AND listing_status = 'online'
    AND (min_size IS NULL OR isnan(min_size) OR volume >= min_size)
