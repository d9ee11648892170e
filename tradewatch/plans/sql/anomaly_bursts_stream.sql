-- uses: scored_trades
WITH marked AS (
    SELECT *, epoch_us(utc) - epoch_us(lag(utc) OVER (PARTITION BY symbol ORDER BY utc)) AS pause
    FROM scored_trades
    WHERE anomaly_prediction = 1
), numbered AS (
    SELECT *, count(*) FILTER (pause > 300000000) OVER (PARTITION BY symbol ORDER BY utc) AS burst
    FROM marked
)
SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS anomalies,
    sum(volume) AS total_volume, max(anomaly_score) AS max_score
FROM numbered
GROUP BY symbol, burst
