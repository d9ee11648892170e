-- uses: topic_trades, newest_model
WITH vectors AS (
    SELECT t.*, m.*, hour(utc)::INT AS hour_of_day, dayofweek(utc)::INT + 1 AS day_of_week,
        [price, volume, hour_of_day, day_of_week]
            || [(label = side)::DOUBLE FOR label IN side_labels]
            || [(label = symbol)::DOUBLE FOR label IN symbol_labels] AS features_array
    FROM (FROM topic_trades WHERE is_clean) t, newest_model m
), measured AS (
    SELECT *, [list_distance(center, features_array) FOR center IN centers] AS distances
    FROM vectors
)
SELECT *, list_min(distances) AS anomaly_score,
    list_position(distances, anomaly_score) - 1 AS cluster,
    (anomaly_score >= threshold)::INT AS anomaly_prediction
FROM measured
