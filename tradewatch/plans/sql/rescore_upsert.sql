-- uses: scores_by_model, newest_model
WITH entered AS (
    SELECT s.*
    FROM scores_by_model s, newest_model n
    WHERE (s.model_id = n.model_id AND landed_at >= n.saved_at - INTERVAL 24 HOUR)
        OR (s.model_id = (SELECT model_id FROM saved_models ORDER BY 1 DESC LIMIT 1 OFFSET 1)
            AND landed_at < n.saved_at)
)
SELECT line_id, symbol, ts, model_id, cluster, anomaly_score, anomaly_prediction,
    arg_min(anomaly_prediction, model_id) OVER (PARTITION BY line_id) AS first_prediction
FROM entered
QUALIFY model_id = max(model_id) OVER (PARTITION BY line_id)
