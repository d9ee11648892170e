-- uses: typed_trades
SELECT *, [rule FOR rule IN [
    IF(utc IS NOT NULL, NULL, 'timestamp'),
    IF(price > 0, NULL, 'price'),
    IF(volume > 0, NULL, 'volume'),
    IF(side IN ('buy', 'sell'), NULL, 'side'),
    IF(symbol IN ('BTC-USD', 'ETH-USD', 'SOL-USD', 'DOGE-USD', 'ADA-USD'), NULL, 'symbol')
] IF rule IS NOT NULL] AS failed_rules
FROM typed_trades
