-- uses: scored_records
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, utc) AS opens, opens + INTERVAL 5 MINUTE AS closes
    FROM scored_records
)
SELECT symbol, @instant(opens) AS window_start, @instant(closes) AS window_end,
    count(*) AS trades, sum(anomaly_prediction)::BIGINT AS anomalies,
    max(anomaly_score) AS max_score
FROM windowed
WHERE @utc(appended_at) <= closes + INTERVAL 1 HOUR
GROUP BY ALL
