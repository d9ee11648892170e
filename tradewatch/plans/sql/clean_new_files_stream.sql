-- uses: file_trades
SELECT object_key, utc::DATE AS trade_date, symbol, price, volume, side, "timestamp", ts
FROM file_trades
WHERE is_clean
