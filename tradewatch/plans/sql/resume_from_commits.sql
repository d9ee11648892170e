-- uses: topic_texts, reader_positions
SELECT partition_id, record_offset, appended_at, message
FROM topic_texts JOIN reader_positions USING (partition_id)
WHERE group_name = 'stock-consumer-group' AND record_offset >= next_offset
