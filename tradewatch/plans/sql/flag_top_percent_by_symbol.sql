-- uses: scored_trades
WITH cuts AS (
    SELECT symbol, anomaly_score AS symbol_threshold
    FROM scored_trades
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY anomaly_score)
        = (99 * count(*) OVER (PARTITION BY symbol) + 99) // 100
)
SELECT line_id, symbol, anomaly_score, symbol_threshold, anomaly_prediction = 1 AS flagged_by_model
FROM scored_trades JOIN cuts USING (symbol)
WHERE anomaly_score >= symbol_threshold
