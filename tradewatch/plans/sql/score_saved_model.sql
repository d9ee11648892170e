-- uses: scored_trades
SELECT line_id, symbol, side, price, volume, ts, cluster, anomaly_score, anomaly_prediction
FROM scored_trades
