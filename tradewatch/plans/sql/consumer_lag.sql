-- uses: reader_positions
WITH pairs AS (
    FROM (SELECT DISTINCT group_name FROM offset_commits),
        (SELECT DISTINCT partition_id FROM topic_records)
), readers AS (
    FROM pairs LEFT JOIN reader_positions USING (group_name, partition_id)
)
SELECT group_name, r.partition_id, next_offset, count(record_offset) AS unread_records,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS unread_bytes,
    min(appended_at) AS oldest_unread_at
FROM readers r
LEFT JOIN topic_records t ON t.partition_id = r.partition_id AND record_offset >= next_offset
GROUP BY ALL
