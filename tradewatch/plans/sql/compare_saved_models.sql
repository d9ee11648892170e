-- uses: scores_by_model, scored_trades
SELECT s.model_id, s.symbol, count(*) AS trades, avg(s.anomaly_score) AS mean_score,
    sum(s.anomaly_prediction)::BIGINT AS anomalies,
    count(*) FILTER (s.anomaly_prediction = 1 AND n.anomaly_prediction = 1) AS flagged_by_both,
    count(*) FILTER (s.anomaly_prediction = 1 AND n.anomaly_prediction = 0) AS only_this,
    count(*) FILTER (s.anomaly_prediction = 0 AND n.anomaly_prediction = 1) AS only_newest
FROM scores_by_model s JOIN scored_trades n USING (line_id)
GROUP BY ALL
