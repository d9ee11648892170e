-- uses: scored_trades
SELECT coalesce(s.cluster, -1) AS cluster,
    count(*) AS trades, sum(anomaly_prediction)::BIGINT AS anomalies,
    avg(anomaly_prediction) AS anomaly_rate, avg(anomaly_score) AS mean_score,
    max(anomaly_score) AS max_score
FROM scored_trades s
GROUP BY ROLLUP (s.cluster)
HAVING count(*) > 0
