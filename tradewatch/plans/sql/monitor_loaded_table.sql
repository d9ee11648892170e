-- uses: scored_trades
SELECT row_number() OVER (ORDER BY anomaly_score DESC, line_id) AS anomaly_rank,
    line_id, symbol, side, price, volume, "timestamp", cluster, anomaly_score,
    CASE WHEN landed_at < saved_at THEN 1 ELSE 2 END AS alerted_in
FROM scored_trades
WHERE anomaly_prediction = 1
ORDER BY anomaly_rank
