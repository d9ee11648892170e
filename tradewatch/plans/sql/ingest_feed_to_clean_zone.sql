-- uses: normalize_feed_stream
WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match("timestamp",
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
    THEN TRY_CAST(regexp_extract("timestamp", '^.{10}(.{9}(\.\d{1,6})?)?') AS TIMESTAMP)
        - coalesce(TRY_CAST(regexp_extract("timestamp", '\+(\d\d:\d\d)$', 1) AS INTERVAL), '0s')
        + coalesce(TRY_CAST(regexp_extract("timestamp", '-(\d\d:\d\d)$', 1) AS INTERVAL), '0s')
    END AS utc
    FROM normalize_feed_stream
)
SELECT symbol, price, volume, side, "timestamp", @instant(utc) AS ts
FROM timed
WHERE utc IS NOT NULL AND price > 0 AND volume > 0 AND side IN ('buy', 'sell')
