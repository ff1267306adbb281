"""Independent DuckDB SQL reference implementations of the lake queries, used by the tests."""

from weirstone.sources.sql import CSV_LINES

LAKE_FILES = """
lake_files AS (
    SELECT
        name AS file_name, path[2] AS zone, path[3] AS dataset, path[:-2] AS folder, updated_at, content,
        CASE WHEN name LIKE '%.csv' THEN 'csv' WHEN name LIKE '%.json' THEN 'json' ELSE 'other' END AS format,
        octet_length(content) AS size_bytes
    FROM (SELECT *, split(name, '/') AS path FROM bucket_objects)
    WHERE path[1] = 'lake' AND len(path) >= 4 AND left(path[-1], 1) NOT IN ('_', '.')
)"""

LAKE_ASSETS = f"""
WITH {LAKE_FILES}
SELECT
    zone, dataset, format, 'customer-engagements' AS lake, count(*) AS file_count,
    sum(size_bytes)::BIGINT AS total_bytes, count(DISTINCT folder) AS folder_count, max(updated_at) AS last_updated
FROM lake_files GROUP BY 1, 2, 3"""

LAKE_VALUES = f"""{LAKE_FILES}, {CSV_LINES},
csv_records AS (
    FROM (
        SELECT file_name, fields, arg_min_null(fields, line_no) OVER (PARTITION BY file_name) AS names FROM csv_lines
        QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
    )
    WHERE len(names) = len(fields)
),
json_records AS (
    FROM (
        SELECT file_name, try_cast(unnest(split(try(decode(content)), chr(10))) AS JSON) AS record
        FROM lake_files WHERE format = 'json'
    )
    WHERE json_type(record) = 'OBJECT'
),
file_values AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(text, '-?[0-9]+') THEN 'integer'
            WHEN regexp_full_match(text, '-?[0-9]+[.][0-9]+') THEN 'float'
            WHEN text IN ('true', 'false') THEN 'boolean'
            ELSE 'string'
        END AS kind
    FROM (SELECT file_name, unnest(names) AS field_name, unnest(fields) AS text FROM csv_records)
    WHERE text IS NOT NULL AND field_name IS NOT NULL
    UNION ALL
    SELECT
        file_name, member.key, member.value::VARCHAR,
        CASE member.type
            WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'float'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string' ELSE 'nested'
        END
    FROM json_records, json_each(record) member WHERE member.type <> 'NULL'
),
lake_values AS (SELECT zone, dataset, updated_at, file_values.* FROM file_values JOIN lake_files USING (file_name))"""

FIELD_TYPE = """
    CASE
        WHEN min(kind) = max(kind) THEN min(kind)
        WHEN list_sort(list(DISTINCT kind)) = ['float', 'integer'] THEN 'float'
        ELSE 'string'
    END"""

LAKE_SCHEMAS = f"""
WITH {LAKE_VALUES}
SELECT zone, dataset, field_name, {FIELD_TYPE} AS field_type, count(*) AS value_count
FROM lake_values GROUP BY 1, 2, 3"""

PARTITION_PROFILES = f"""
WITH {LAKE_VALUES},
placed AS (
    SELECT file_name, zone, dataset, [part[4:] FOR part IN folder[4:] IF starts_with(part, 'dt=')][1] AS dt
    FROM lake_files
),
sizes AS (
    SELECT zone, dataset, dt, count(*) AS row_count
    FROM (SELECT file_name FROM csv_records UNION ALL SELECT file_name FROM json_records) JOIN placed USING (file_name)
    GROUP BY 1, 2, 3
),
fields AS (SELECT zone, dataset, field_name, {FIELD_TYPE} AS field_type FROM lake_values GROUP BY 1, 2, 3),
cells AS (FROM sizes JOIN fields USING (zone, dataset)),
found AS (SELECT lake_values.*, dt FROM lake_values JOIN placed USING (file_name))
SELECT
    c.zone, c.dataset, c.dt, c.field_name, field_type, row_count, count(text) AS value_count,
    sum(try_cast(text AS DOUBLE)) FILTER (field_type IN ('integer', 'float')) AS number_sum,
    (sum((text = 'true')::INTEGER) FILTER (field_type = 'boolean'))::BIGINT AS true_count
FROM cells c LEFT JOIN found f
    ON c.zone = f.zone AND c.dataset = f.dataset AND c.field_name = f.field_name AND c.dt IS NOT DISTINCT FROM f.dt
GROUP BY 1, 2, 3, 4, 5, 6"""
