-- uses: scores_by_model
WITH in_force AS (
    SELECT line_id, model_id, cluster, anomaly_score, anomaly_prediction
    FROM scores_by_model
    WHERE saved_at <= ts
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY saved_at DESC, model_id DESC) = 1
)
SELECT line_id, symbol, ts, model_id, cluster, anomaly_score, anomaly_prediction
FROM valid_trades LEFT JOIN in_force USING (line_id)
