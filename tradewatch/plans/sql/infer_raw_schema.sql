-- uses: file_trades
WITH entries AS (
    SELECT key AS field_name, CASE
        WHEN type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(value::VARCHAR AS BIGINT) IS NULL
            THEN 'DOUBLE'
        ELSE replace(type, 'UBIGINT', 'BIGINT')
    END AS kind
    FROM file_trades, json_each(object)
), fields AS (
    SELECT field_name, list_sort(list(DISTINCT kind) FILTER (kind != 'NULL')) AS kinds,
        count(*) AS line_count, count(*) FILTER (kind = 'NULL') AS null_count,
        count(*) FILTER (kind = 'VARCHAR') AS string_count
    FROM entries
    GROUP BY field_name
)
SELECT field_name, CASE
    WHEN kinds = ['BIGINT'] THEN 'bigint'
    WHEN kinds IN (['DOUBLE'], ['BIGINT', 'DOUBLE']) THEN 'double'
    WHEN kinds = ['BOOLEAN'] THEN 'boolean'
    WHEN kinds = ['ARRAY'] THEN 'array'
    WHEN kinds = ['OBJECT'] THEN 'struct'
    ELSE 'string'
END AS inferred_type, line_count, null_count, string_count
FROM fields
