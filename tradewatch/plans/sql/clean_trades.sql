-- uses: valid_trades
SELECT line_id, symbol, price, volume, side, "timestamp", ts FROM valid_trades
