-- uses: raw_lines
WITH objects AS (
    SELECT *, CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
        THEN line_text::JSON END AS object
    FROM raw_lines
), fields AS (
    SELECT *, object ->> 'price' AS price_text, object ->> 'volume' AS volume_text,
        object ->> 'timestamp' AS time_text
    FROM objects
)
SELECT object_key, object, object ->> 'symbol' AS symbol,
    @number(price_text) AS price, @number(volume_text) AS volume, object ->> 'side' AS side,
    time_text AS "timestamp",
    CASE WHEN regexp_full_match(time_text,
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
    THEN TRY_CAST(regexp_extract(time_text, '^.{10}(.{9}(\.\d{1,6})?)?') AS TIMESTAMP)
        - coalesce(TRY_CAST(regexp_extract(time_text, '\+(\d\d:\d\d)$', 1) AS INTERVAL), '0s')
        + coalesce(TRY_CAST(regexp_extract(time_text, '-(\d\d:\d\d)$', 1) AS INTERVAL), '0s')
    END AS utc,
    @instant(utc) AS ts,
    coalesce(utc IS NOT NULL AND price > 0 AND volume > 0 AND side IN ('buy', 'sell')
    AND symbol IN ('BTC-USD', 'ETH-USD', 'SOL-USD', 'DOGE-USD', 'ADA-USD'), false) AS is_clean
FROM fields
