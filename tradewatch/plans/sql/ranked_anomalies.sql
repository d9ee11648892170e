-- uses: scored_trades
SELECT row_number() OVER (ORDER BY anomaly_score DESC, line_id) AS anomaly_rank,
    line_id, symbol, side, price, volume, ts, cluster, anomaly_score
FROM scored_trades
WHERE anomaly_prediction = 1
ORDER BY anomaly_rank
