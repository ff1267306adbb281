"""Independent DuckDB SQL reference implementations of the table queries, used in tests."""

from weirstone.sources.sql import CSV_LINES


def _try_cast_integer(expr: str, data_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {data_type}) END"


def _is_invalid_integer(expr: str, data_type: str) -> str:
    return f"({expr} IS NOT NULL AND {_try_cast_integer(expr, data_type)} IS NULL)"


CUSTOMER_LINES = f"""{CSV_LINES},
customer_lines AS (
    SELECT
        *, fields[1] AS customer_id, fields[2] AS name, fields[3] AS location,
        CASE
            WHEN len(fields) IS DISTINCT FROM 3 THEN 'malformed'
            WHEN list_count(fields) < 3 THEN 'null_value'
            WHEN length(fields[1]) > 36 THEN 'too_long'
        END AS fault
    FROM csv_lines WHERE regexp_full_match(file_name, 'import/customer/[^/]*')
),
customer_verdicts AS (
    SELECT
        *, coalesce(fault, if(count(*) OVER (PARTITION BY fault, customer_id) > 1, 'duplicate_key', NULL)) AS reason
    FROM customer_lines
)"""

IMPORTED_CUSTOMERS = f"""
WITH {CUSTOMER_LINES}
SELECT customer_id, name, location FROM customer_verdicts WHERE reason IS NULL"""

REJECTED_CUSTOMER_LINES = f"""
WITH {CUSTOMER_LINES}
SELECT file_name, line_no, line, reason FROM customer_verdicts WHERE reason IS NOT NULL"""

STORE_VISITS = f"""
WITH {CSV_LINES},
records AS (
    SELECT fields, arg_min(fields, line_no) OVER (PARTITION BY file_name) AS names
    FROM csv_lines WHERE starts_with(file_name, 'lake/raw-event-data/store_visits/')
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
),
named AS (SELECT map(names, fields) AS record FROM records WHERE len(names) = len(fields))
SELECT
    {_try_cast_integer("record['visit_no']")} AS visit_no, record['store'] AS store,
    try_strptime(record['visit_day'], '%Y-%m-%d')::DATE AS visit_day, try_cast(record['spend'] AS DOUBLE) AS spend,
    CASE record['is_member'] WHEN 'true' THEN true WHEN 'false' THEN false END AS is_member, record['coupon'] AS coupon
FROM named"""

BANKING_FILE_OUTCOMES = f"""
WITH {CSV_LINES},
files AS (
    SELECT name AS file_name, split_part(name, '/', 2) AS table_name
    FROM bucket_objects WHERE regexp_full_match(name, 'import/(portfolio|category|product)/.*[.]csv')
),
checked AS (
    SELECT
        file_name, table_name, {_try_cast_integer("fields[1]")} AS id,
        coalesce(id IS NOT NULL AND CASE table_name
            WHEN 'portfolio' THEN len(fields) = 4
            WHEN 'category' THEN len(fields) = 3 AND {_try_cast_integer("fields[2]")} IS NOT NULL
            ELSE len(fields) = 6 AND {_try_cast_integer("fields[2]")} IS NOT NULL AND {_try_cast_integer("fields[3]")} IS NOT NULL
                AND greatest(length(fields[5]), length(fields[6]), 0) <= 25
        END, false) AS is_sound
    FROM csv_lines JOIN files USING (file_name)
),
judged AS (
    SELECT file_name, is_sound AND count(*) OVER (PARTITION BY table_name, is_sound, id) = 1 AS is_good FROM checked
)
SELECT
    file_name, table_name, count(is_good) AS line_count, count(*) FILTER (NOT is_good) AS bad_lines,
    if(bad_lines = 0, line_count, 0) AS stored_rows
FROM files LEFT JOIN judged USING (file_name) GROUP BY 1, 2"""

STAFFING_LINE_OUTCOMES = f"""
WITH {CSV_LINES},
checked AS (
    SELECT
        file_name, line_no, split_part(file_name, '/', 2) AS table_name,
        if(table_name = 'countries', fields[1], ({_try_cast_integer("fields[1]")})::VARCHAR) AS id,
        CASE
            WHEN len(fields) IS DISTINCT FROM CASE table_name WHEN 'regions' THEN 2 WHEN 'countries' THEN 3 ELSE 4 END
                THEN 'malformed'
            WHEN fields[1] IS NULL THEN 'null_key'
            WHEN CASE table_name
                WHEN 'regions' THEN {_is_invalid_integer("fields[1]", "BIGINT")} OR length(fields[2]) > 25
                WHEN 'countries' THEN length(fields[1]) > 2 OR length(fields[2]) > 40
                    OR {_is_invalid_integer("fields[3]", "BIGINT")}
                ELSE {_is_invalid_integer("fields[1]", "SMALLINT")} OR length(fields[2]) > 30
                    OR {_is_invalid_integer("fields[3]", "INTEGER")} OR {_is_invalid_integer("fields[4]", "SMALLINT")}
            END THEN 'bad_type'
        END AS fault
    FROM csv_lines WHERE regexp_matches(file_name, '^import/(regions|countries|departments)/')
)
SELECT
    file_name, line_no, table_name,
    coalesce(fault, if(row_number() OVER same_key = 1, 'stored', 'duplicate_key')) AS outcome
FROM checked WINDOW same_key AS (PARTITION BY table_name, fault, id ORDER BY file_name, line_no)"""

USER_PROFILE_VIOLATIONS = """
WITH fields AS (
    SELECT
        id, unnest(['age', 'city', 'state', 'traffic_source']) AS column_name,
        unnest([
            CASE WHEN age IS NULL THEN 'not_null' WHEN age NOT BETWEEN -32768 AND 32767 THEN 'out_of_range' END,
            CASE WHEN city IS NULL THEN 'not_null' WHEN length(city) > 40 THEN 'too_long' END,
            CASE WHEN state IS NULL THEN 'not_null' WHEN length(state) > 25 THEN 'too_long' END,
            CASE WHEN length(traffic_source) > 25 THEN 'too_long' END
        ]) AS rule,
        unnest([age::VARCHAR, city, state, traffic_source]) AS bad_value
    FROM shop_users
)
FROM fields WHERE rule IS NOT NULL"""

DUPLICATE_KEYS = """
SELECT
    'match_events' AS table_name, id::VARCHAR AS key_1, NULL::VARCHAR AS key_2, count(*) AS row_count,
    count(DISTINCT t) AS distinct_rows
FROM match_events t GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'web_sessions', full_visitor_id, visit_id::VARCHAR, count(*), count(DISTINCT t)
FROM web_sessions t GROUP BY full_visitor_id, visit_id HAVING count(*) > 1
UNION ALL
SELECT 'order_items', id::VARCHAR, NULL, count(*), count(DISTINCT t)
FROM order_items t GROUP BY id HAVING count(*) > 1"""

CURRENT_CELLS = """
SELECT target_table, row_key, family, qualifier, ts, export_no, value
FROM wide_cells
WHERE (target_table = 'SessionHistory' AND family IN ('Engagements', 'Sales'))
    OR (target_table = 'PersonalizedProducts' AND family = 'Recommendations')
QUALIFY row_number() OVER (
    PARTITION BY target_table, row_key, family, qualifier ORDER BY ts DESC, export_no DESC, value DESC
) = 1"""

LATEST_SESSION_ROWS = f"""
WITH cells AS (
    SELECT row_key, family, qualifier, struct_pack(qualifier, ts, value) AS cell
    FROM ({CURRENT_CELLS}) WHERE target_table = 'SessionHistory'
)
SELECT
    row_key,
    coalesce(list(cell ORDER BY qualifier) FILTER (family = 'Engagements'), []) AS engagement_cells,
    coalesce(list(cell ORDER BY qualifier) FILTER (family = 'Sales'), []) AS sales_cells,
    (
        SELECT count(DISTINCT (w.family, w.qualifier, w.ts)) FROM wide_cells w
        WHERE w.row_key = cells.row_key AND w.target_table = 'SessionHistory' AND w.family IN ('Engagements', 'Sales')
    ) AS version_count
FROM cells GROUP BY row_key"""
