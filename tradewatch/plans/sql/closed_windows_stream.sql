-- uses: scored_records
-- The result when the whole topic arrives as one micro-batch. The watermark starts at the epoch.
WITH windowed AS (
    SELECT *, least(utc, @utc(appended_at)) AS event_time,
        time_bucket(INTERVAL 5 MINUTE, event_time) AS opens, opens + INTERVAL 5 MINUTE AS closes
    FROM scored_records
)
SELECT symbol, @instant(opens) AS window_start, @instant(closes) AS window_end,
    count(*) AS trades, sum(anomaly_prediction)::BIGINT AS anomalies,
    max(anomaly_score) AS max_score
FROM windowed
WHERE epoch_us(closes) > 0 AND closes <= (SELECT max(event_time) FROM windowed) - INTERVAL 1 HOUR
GROUP BY ALL
