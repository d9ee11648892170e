-- uses: judged_frames
SELECT frame_id, received_at, outcome AS reason,
    CASE outcome
        WHEN 'missing_field' THEN missing
        WHEN 'bad_number' THEN IF(price IS NULL, 'price', 'last_size')
    END AS field_name,
    payload
FROM judged_frames
WHERE outcome IN ('malformed', 'missing_field', 'bad_number')
