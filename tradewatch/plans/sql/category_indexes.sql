-- uses: valid_trades
WITH counts AS (
    SELECT 'side' AS feature, side AS label, count(*) AS trades FROM valid_trades GROUP BY side
    UNION ALL
    SELECT 'symbol', symbol, count(*) FROM valid_trades GROUP BY symbol
)
SELECT feature, label,
    (row_number() OVER (PARTITION BY feature ORDER BY trades DESC, label) - 1)::INT AS label_index,
    trades
FROM counts
