-- uses: scored_records
SELECT partition_id, record_offset, symbol, side, price, volume, ts, cluster, anomaly_score,
    anomaly_prediction
FROM scored_records
