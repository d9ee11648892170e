-- uses: scored_trades, enrich_with_quotes
WITH trades AS (
    SELECT unnest([q.symbol, 'ALL']) AS scope, s.anomaly_score AS score,
        price_ratio < 0.9 OR price_ratio > 1.1 AS is_mispriced,
        price_ratio IS NOT NULL AND q.anomaly_prediction = 1 AS is_flagged
    FROM enrich_with_quotes q JOIN scored_trades s USING (line_id)
), counts AS (
    SELECT scope, count(*) AS trades, count(is_mispriced) AS judged_trades,
        count(*) FILTER (is_mispriced) AS mispriced, count(*) FILTER (is_flagged) AS flagged,
        count(*) FILTER (is_mispriced AND is_flagged) AS caught
    FROM trades GROUP BY scope
), pairs AS (
    SELECT scope, avg((1 + sign(bad.score - fair.score)) / 2) AS score_auc
    FROM (FROM trades WHERE is_mispriced) bad JOIN (FROM trades WHERE NOT is_mispriced) fair
        USING (scope)
    GROUP BY scope
)
SELECT scope AS symbol, trades, judged_trades, mispriced, flagged, caught,
    caught / nullif(flagged, 0) AS flag_precision, caught / nullif(mispriced, 0) AS flag_recall,
    score_auc
FROM counts LEFT JOIN pairs USING (scope)
