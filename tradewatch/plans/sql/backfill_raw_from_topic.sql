-- uses: topic_trades, landed_copies
SELECT partition_id, record_offset, symbol, price, volume, side, "timestamp"
FROM topic_trades LEFT JOIN landed_copies USING (symbol, side, price, volume, utc)
WHERE is_clean
QUALIFY coalesce(copies, 0) < row_number() OVER (
    PARTITION BY symbol, side, price, volume, utc ORDER BY partition_id, record_offset
)
