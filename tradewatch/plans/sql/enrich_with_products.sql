-- uses: scored_trades
SELECT line_id, s.symbol, ts, price, volume, anomaly_score, anomaly_prediction,
    p.symbol IS NOT NULL AS is_listed, display_name, sector, listing_status, min_size
FROM scored_trades s LEFT JOIN products p ON p.symbol = s.symbol
