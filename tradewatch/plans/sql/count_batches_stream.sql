-- uses: topic_trades
WITH numbered AS (
    SELECT *,
        (row_number() OVER (PARTITION BY partition_id ORDER BY record_offset) - 1) // 100
            AS batch_number
    FROM topic_trades
    WHERE object IS NOT NULL
)
SELECT partition_id, batch_number, min(record_offset) AS first_offset,
    max(record_offset) AS last_offset, arg_max(appended_at, record_offset) AS flushed_at,
    'raw/stock-data/batch_' || epoch_us(flushed_at) // 1000000 || '.json' AS batch_label
FROM numbered
GROUP BY partition_id, batch_number
HAVING count(*) = 100
