-- uses: scored_records
SELECT symbol, utc::DATE AS trade_date, count(*) AS trades, sum(volume) AS total_volume,
    sum(anomaly_prediction)::BIGINT AS anomalies, max(anomaly_score) AS max_score,
    max(ts) AS last_ts, last(price ORDER BY utc, partition_id, record_offset) AS last_price
FROM scored_records
GROUP BY ALL
