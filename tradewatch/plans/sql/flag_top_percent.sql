-- uses: scored_trades
WITH cut AS (
    SELECT anomaly_score AS value
    FROM scored_trades
    QUALIFY row_number() OVER (ORDER BY anomaly_score) = (99 * count(*) OVER () + 99) // 100
)
SELECT line_id, symbol, anomaly_score, value AS threshold,
    (anomaly_score >= value)::INT AS anomaly_prediction
FROM scored_trades, cut
