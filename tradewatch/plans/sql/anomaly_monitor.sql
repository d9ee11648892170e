-- uses: scored_trades
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, utc) - to_minutes(15 * step) AS opens,
        opens + INTERVAL 1 HOUR AS closes
    FROM scored_trades, range(4) steps(step)
)
SELECT symbol, @instant(opens) AS window_start, @instant(closes) AS window_end,
    count(*) AS trades, sum(anomaly_prediction)::BIGINT AS anomalies,
    avg(anomaly_prediction) AS anomaly_rate, max(anomaly_score) AS max_score
FROM windowed
GROUP BY ALL
