-- uses: topic_trades, reader_positions
WITH backlog AS (
    SELECT partition_id, record_offset, object IS NOT NULL AS landed,
        (row_number() OVER (ORDER BY record_offset, partition_id) - 1)
            // ((count(*) OVER () + 3) // 4) AS batch_number
    FROM topic_trades JOIN reader_positions USING (partition_id)
    WHERE group_name = 'stock-consumer-group' AND record_offset >= next_offset
)
SELECT *, max(record_offset) OVER (PARTITION BY partition_id, batch_number) + 1 AS committed_offset
FROM backlog
