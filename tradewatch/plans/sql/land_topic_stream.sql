-- uses: topic_trades
SELECT symbol, price, volume, side, "timestamp" FROM topic_trades WHERE object IS NOT NULL
