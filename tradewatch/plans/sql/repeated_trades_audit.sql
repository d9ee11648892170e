-- uses: valid_trades
SELECT min(line_id) AS first_line_id, symbol, side, price, volume, ts, count(*) AS copies,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM valid_trades
GROUP BY ALL
HAVING count(*) > 1
