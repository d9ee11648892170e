-- uses: scored_trades
SELECT line_id, price, volume, side, symbol, "timestamp", hour_of_day, day_of_week,
    coalesce(list_position(side_labels, side) - 1, len(side_labels))::DOUBLE AS side_index,
    coalesce(list_position(symbol_labels, symbol) - 1, len(symbol_labels))::DOUBLE AS symbol_index,
    features_array, cluster, anomaly_score, anomaly_prediction
FROM scored_trades
