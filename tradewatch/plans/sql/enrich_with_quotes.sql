-- uses: scored_trades
WITH usable AS (
    SELECT symbol, quoted_at, quote_id, (bid + ask) / 2 AS mid_price
    FROM index_quotes
    WHERE symbol IS NOT NULL AND quoted_at IS NOT NULL
        AND isfinite(bid) AND bid > 0 AND isfinite(ask) AND ask > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, quoted_at ORDER BY quote_id DESC) = 1
)
SELECT line_id, s.symbol, ts, price, anomaly_prediction, quote_id, quoted_at, mid_price,
    price / mid_price AS price_ratio
FROM scored_trades s ASOF LEFT JOIN usable q ON q.symbol = s.symbol AND s.ts >= q.quoted_at
