-- uses: typed_trades, learned_labels
SELECT line_id, hour(utc)::INT AS hour_of_day, dayofweek(utc)::INT + 1 AS day_of_week,
    coalesce(list_position(sides, side) - 1, len(sides))::DOUBLE AS side_index,
    coalesce(list_position(symbols, symbol) - 1, len(symbols))::DOUBLE AS symbol_index,
    [(label IS NOT DISTINCT FROM side)::DOUBLE FOR label IN sides] AS side_ohe,
    [(label IS NOT DISTINCT FROM symbol)::DOUBLE FOR label IN symbols] AS symbol_ohe,
    [price, volume, hour_of_day, day_of_week] || side_ohe || symbol_ohe AS features_array
FROM typed_trades, learned_labels
WHERE utc IS NOT NULL AND price > 0 AND volume > 0
