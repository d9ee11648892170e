WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
        THEN payload::JSON END AS object
    FROM ticker_frames
), fields AS (
    SELECT *, object ->> 'type' AS type, object ->> 'product_id' AS symbol,
        object ->> 'price' AS price_text, object ->> 'last_size' AS size_text,
        object ->> 'side' AS side, object ->> 'time' AS "timestamp",
        [name FOR name IN ['product_id', 'price', 'last_size', 'side', 'time']
            IF coalesce(json_extract_string(object, name), '') = ''
            OR (json_type(object, name) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                AND TRY_CAST(json_extract_string(object, name) AS DOUBLE) = 0)][1] AS missing
    FROM objects
), numbers AS (
    SELECT *, @number(price_text) AS price, @number(size_text) AS volume FROM fields
)
SELECT *, CASE
    WHEN object IS NULL THEN 'malformed'
    WHEN type IS DISTINCT FROM 'ticker' THEN 'not_ticker'
    WHEN missing IS NOT NULL THEN 'missing_field'
    WHEN price IS NULL OR volume IS NULL THEN 'bad_number'
    WHEN symbol NOT IN ('BTC-USD', 'ETH-USD', 'SOL-USD', 'DOGE-USD', 'ADA-USD') THEN 'unsubscribed'
    ELSE 'trade'
END AS outcome
FROM numbers
