-- uses: scored_trades, valid_trades
SELECT a.line_id, a.symbol, a.ts, a.price, a.volume, a.anomaly_score,
    count(t.line_id) AS prior_trades, coalesce(sum(t.volume), 0) AS prior_volume,
    sum(t.price * t.volume) / sum(t.volume) AS prior_price
FROM (FROM scored_trades WHERE anomaly_prediction = 1) a
LEFT JOIN valid_trades t
    ON t.symbol = a.symbol AND t.utc >= a.utc - INTERVAL 300 SECOND AND t.utc < a.utc
GROUP BY ALL
