-- uses: scored_trades
SELECT symbol, count(*) AS trades, count(*) FILTER (side = 'buy') AS buy_trades,
    sum(volume) AS total_volume, min(price) AS min_price, max(price) AS max_price,
    sum(price * volume) / sum(volume) AS weighted_price,
    sum(anomaly_prediction)::BIGINT AS anomalies, avg(anomaly_prediction) AS anomaly_rate,
    max(anomaly_score) AS max_score
FROM scored_trades
GROUP BY symbol
