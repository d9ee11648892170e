-- uses: scored_trades
SELECT notice_id, notice_kind, count(line_id) AS trades,
    coalesce(sum(anomaly_prediction), 0)::BIGINT AS anomalies,
    avg(anomaly_prediction) AS anomaly_rate, max(anomaly_score) AS max_score
FROM market_notices n
LEFT JOIN scored_trades s
    ON coalesce(n.symbol = s.symbol, true) AND starts_at <= ts AND coalesce(ts < ends_at, true)
GROUP BY ALL
