-- uses: scored_trades
WITH squared AS (
    SELECT *, 4 + len(side_labels) AS last_side,
        [pow(features_array[slot] - centers[cluster + 1][slot], 2)
            FOR slot IN generate_series(1, len(features_array))] AS squares
    FROM scored_trades
    WHERE anomaly_prediction = 1
), grouped AS (
    SELECT *, list_sum(squares) AS total, squares[:4] || [
        coalesce(list_sum(squares[5:last_side]), 0), coalesce(list_sum(squares[last_side + 1:]), 0)
    ] AS amounts
    FROM squared
)
SELECT line_id, symbol, cluster, anomaly_score,
    [IF(total > 0, amount / total, 0) FOR amount IN amounts] AS shares,
    CASE WHEN total > 0 THEN ['price', 'volume', 'hour_of_day', 'day_of_week', 'side', 'symbol'][
        list_position(amounts, list_max(amounts))
    ] END AS main_feature
FROM grouped
