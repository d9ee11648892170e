-- uses: valid_trades
SELECT symbol, side, price, volume, utc, count(*) AS copies FROM valid_trades GROUP BY ALL
