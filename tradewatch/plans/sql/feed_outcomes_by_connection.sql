-- uses: judged_frames
SELECT connection_id, outcome, count(*) AS frames,
    count(*) / sum(count(*)) OVER (PARTITION BY connection_id) AS frame_share,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM judged_frames
GROUP BY connection_id, outcome
