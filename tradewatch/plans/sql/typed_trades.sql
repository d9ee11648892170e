SELECT line_id, landed_at, symbol, side, timestamp_text AS "timestamp",
    r.price AS price_text, @number(r.price) AS price,
    r.volume AS volume_text, @number(r.volume) AS volume,
    CASE WHEN regexp_full_match(timestamp_text,
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
    THEN TRY_CAST(regexp_extract(timestamp_text, '^.{10}(.{9}(\.\d{1,6})?)?') AS TIMESTAMP)
        - coalesce(TRY_CAST(regexp_extract(timestamp_text, '\+(\d\d:\d\d)$', 1) AS INTERVAL), '0s')
        + coalesce(TRY_CAST(regexp_extract(timestamp_text, '-(\d\d:\d\d)$', 1) AS INTERVAL), '0s')
    END AS utc,
    @instant(utc) AS ts
FROM raw_trades r
