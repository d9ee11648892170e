-- uses: scored_trades
SELECT coalesce(s.day_of_week, 0) AS day_of_week, hour_of_day,
    count(*) AS trades, sum(anomaly_prediction)::BIGINT AS anomalies,
    avg(anomaly_prediction) AS anomaly_rate, avg(anomaly_score) AS mean_score
FROM scored_trades s
GROUP BY hour_of_day, ROLLUP (s.day_of_week)
