-- uses: scored_trades
SELECT symbol, @instant(opens) AS minute_start, first(price ORDER BY utc, line_id) AS open_price,
    max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY utc, line_id) AS close_price, sum(volume) AS total_volume,
    count(*) AS trades, sum(anomaly_prediction)::BIGINT AS anomalies
FROM (SELECT *, date_trunc('minute', utc) AS opens FROM scored_trades)
GROUP BY ALL
