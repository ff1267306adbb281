"""Independent DuckDB reference SQL, used in tests, for splitting a bucket's CSV objects into lines and fields."""

CSV_LINES = r"""
csv_texts AS (
    SELECT name, updated_at, regexp_split_to_array(try(decode(content)), '\r?\n') AS lines
    FROM bucket_objects WHERE ends_with(name, '.csv')
),
csv_lines AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
            nullif(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM (
        SELECT name AS file_name, updated_at, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
        FROM csv_texts
    )
    WHERE line <> ''
)"""
