-- uses: scored_trades
WITH hourly AS (
    SELECT symbol, date_trunc('hour', utc) AS opens,
        count(*) AS trades, sum(anomaly_prediction)::BIGINT AS anomalies
    FROM scored_trades
    GROUP BY ALL
), compared AS (
    SELECT h.symbol, @instant(h.opens) AS hour_start, h.trades, h.anomalies,
        coalesce(sum(b.trades), 0)::BIGINT AS baseline_trades,
        coalesce(sum(b.anomalies), 0)::BIGINT AS baseline_anomalies
    FROM hourly h
    LEFT JOIN hourly b
        ON b.symbol = h.symbol AND b.opens >= h.opens - INTERVAL 24 HOUR AND b.opens < h.opens
    GROUP BY ALL
)
SELECT *, anomalies * baseline_trades > 3 * baseline_anomalies * trades AS alert FROM compared
