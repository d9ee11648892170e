WITH files AS (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM raw_objects),
numbered AS (
    SELECT object_key, modified_at, generate_subscripts(lines, 1) AS line_number,
        unnest(lines) AS line_text
    FROM files
)
SELECT * FROM numbered WHERE regexp_matches(line_text, '\S')
