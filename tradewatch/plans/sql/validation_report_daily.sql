-- uses: judged_trades
SELECT @utc(landed_at)::DATE AS landed_date, count(*) AS raw_rows,
    count(*) FILTER (failed_rules[1] = 'timestamp') AS bad_timestamp,
    count(*) FILTER (failed_rules[1] = 'price') AS bad_price,
    count(*) FILTER (failed_rules[1] = 'volume') AS bad_volume,
    count(*) FILTER (failed_rules[1] = 'side') AS bad_side,
    count(*) FILTER (failed_rules[1] = 'symbol') AS bad_symbol,
    count(*) FILTER (len(failed_rules) = 0) AS clean_rows,
    clean_rows / raw_rows AS clean_share
FROM judged_trades
GROUP BY landed_date
