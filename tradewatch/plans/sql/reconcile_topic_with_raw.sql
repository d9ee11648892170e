-- uses: topic_trades, landed_copies
WITH published AS (
    SELECT symbol, side, price, volume, utc, count(*) AS sent
    FROM topic_trades
    WHERE is_clean
    GROUP BY ALL
), compared AS (
    SELECT *, coalesce(copies, 0) AS kept
    FROM published LEFT JOIN landed_copies USING (symbol, side, price, volume, utc)
)
SELECT utc::DATE AS trade_date, symbol, sum(sent)::BIGINT AS topic_trades,
    sum(least(sent, kept))::BIGINT AS landed_trades,
    sum(greatest(sent - kept, 0))::BIGINT AS missing_trades,
    sum(greatest(kept - sent, 0))::BIGINT AS surplus_trades
FROM compared
GROUP BY ALL
