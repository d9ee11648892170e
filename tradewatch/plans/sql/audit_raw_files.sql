-- uses: file_trades
SELECT object_key, strlen(body) AS size_bytes, count(is_clean) AS line_count,
    count(is_clean) - count(object) AS corrupt_lines,
    count(object) FILTER (NOT is_clean) AS rejected_lines,
    count(*) FILTER (is_clean) AS clean_lines,
    min(ts) FILTER (is_clean) AS first_ts, max(ts) FILTER (is_clean) AS last_ts
FROM raw_objects LEFT JOIN file_trades USING (object_key)
GROUP BY ALL
