-- uses: trade_features, valid_trades
WITH slots AS (
    SELECT generate_subscripts(features_array, 1) - 1 AS slot, unnest(features_array) AS value,
        unnest(['price', 'volume', 'hour_of_day', 'day_of_week']
            || ['side=' || label FOR label IN sides]
            || ['symbol=' || label FOR label IN symbols]) AS feature
    FROM trade_features SEMI JOIN valid_trades USING (line_id), learned_labels
)
SELECT slot::INT AS slot, feature, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, var_pop(value) AS variance_value,
    var_pop(value) / nullif(sum(var_pop(value)) OVER (), 0) AS variance_share
FROM slots
GROUP BY slot, feature
