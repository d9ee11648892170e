-- uses: raw_lines
SELECT object_key, line_number, @utc(modified_at)::DATE AS landed_date, line_text FROM raw_lines
