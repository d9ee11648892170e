-- uses: judged_frames
WITH neighbours AS (
    SELECT symbol, lag(received_at) OVER (PARTITION BY symbol ORDER BY received_at) AS silent_from,
        received_at AS silent_until
    FROM judged_frames
    WHERE type = 'ticker' AND symbol != ''
)
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM neighbours
WHERE silent_seconds > 600
