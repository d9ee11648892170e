-- uses: scored_trades
SELECT symbol, utc::DATE AS trade_date,
    row_number() OVER (PARTITION BY symbol, utc::DATE ORDER BY anomaly_score DESC, line_id)::INT
        AS day_rank,
    line_id, ts, side, price, volume, anomaly_score
FROM scored_trades
WHERE anomaly_prediction = 1
QUALIFY day_rank <= 10
