-- uses: scored_trades, newest_model
WITH days AS (
    SELECT utc::DATE AS trade_date, count(*) AS trades, avg(anomaly_score) AS mean_score,
        avg(anomaly_prediction) AS anomaly_rate
    FROM scored_trades
    GROUP BY ALL
), shares AS (
    SELECT trade_date, position,
        avg((cluster = position)::INT) FILTER (utc::DATE = trade_date) AS share,
        avg((cluster = position)::INT) FILTER (utc::DATE < trade_date) AS earlier_share
    FROM days, scored_trades, (SELECT unnest(range(len(centers))) AS position FROM newest_model)
    GROUP BY ALL
)
SELECT trade_date, trades, mean_score, anomaly_rate,
    list(share ORDER BY position) AS cluster_shares,
    sum(abs(share - earlier_share)) / 2 AS share_shift
FROM days JOIN shares USING (trade_date)
GROUP BY ALL
