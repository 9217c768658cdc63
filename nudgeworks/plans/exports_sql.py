"""Reference DuckDB SQL for the export queries."""

from nudgeworks.plans.shared_sql import (
    EXPORT_LINES_CTES,
    IS_VALID_EXAMPLE,
    bits_to_int,
    number,
    parse_numbers,
)

FILE_MANIFEST = f"""
WITH {EXPORT_LINES_CTES}
SELECT f.file_path, f.is_csv, if(f.is_csv, len(f.header), NULL)::INT AS n_columns,
    if(f.is_csv, count(cells), NULL) AS n_rows, if(f.is_csv, count(row_no) - count(cells), NULL) AS n_malformed
FROM files f LEFT JOIN data_lines USING (file_path)
GROUP BY f.file_path, f.is_csv, f.header"""

FOLDER_CONTENTS = f"""
WITH manifest AS (SELECT *, string_split(file_path, '/') AS parts FROM ({FILE_MANIFEST})),
below AS (
    SELECT DISTINCT file_path, is_csv, n_rows, ifnull(array_to_string(parts[:depth], '/'), '') AS folder
    FROM (SELECT *, unnest(range(len(parts))) AS depth FROM manifest)),
totals AS (
    SELECT folder, count(*) AS n_files, count(*) FILTER (is_csv) AS n_csv_files,
        ifnull(sum(n_rows), 0)::BIGINT AS n_rows
    FROM below GROUP BY folder)
SELECT *, CASE WHEN n_csv_files = 0 THEN 'no_csv' WHEN n_rows = 0 THEN 'no_rows' ELSE 'ok' END AS status FROM totals"""

_COLUMN_CELLS_CTES = f"""{EXPORT_LINES_CTES},
headings AS (
    SELECT file_path, header, unnest(header) AS column_name, generate_subscripts(header, 1)::INT AS column_no
    FROM files WHERE is_csv),
column_cells AS (
    SELECT h.*, row_no, cells[column_no] AS cell, {number('cells[column_no]')} AS amount
    FROM headings h LEFT JOIN (FROM data_lines WHERE cells IS NOT NULL) USING (file_path))"""

COLUMN_TYPES = f"""
WITH {_COLUMN_CELLS_CTES}
SELECT file_path, column_no, column_name,
    CASE WHEN count(cell) > count(amount) OR count(row_no) = 0 THEN 'string'
        WHEN count(try_cast(cell AS BIGINT)) FILTER (regexp_full_match(cell, '[+-]?[0-9]+')) = count(row_no)
            THEN 'bigint'
        ELSE 'double' END AS inferred_type,
    count(row_no) - count(cell) AS n_missing, count(cell) - count(amount) AS n_text
FROM column_cells GROUP BY file_path, column_no, column_name"""

UNION_SCHEMA = f"""
WITH {_COLUMN_CELLS_CTES}
SELECT column_name, count(DISTINCT file_path) AS n_files, count(amount) AS n_numbers,
    count(cell) - count(amount) AS n_text, (SELECT count(cells) FROM data_lines WHERE is_csv) - count(cell) AS n_null
FROM column_cells WHERE column_no = list_position(header, column_name) GROUP BY column_name"""

LEADING_INDICATOR_EXAMPLES = f"""
WITH {EXPORT_LINES_CTES}
SELECT file_path, row_no, features, len(labels)::INT AS n_labels, {bits_to_int('labels')} AS code
FROM (SELECT *, {parse_numbers('cells[:11]')} AS features, cells[12:] AS labels FROM data_lines)
WHERE len(header) BETWEEN 12 AND 42 AND {IS_VALID_EXAMPLE}"""

TRAILING_LABEL_EXAMPLES = f"""
WITH {EXPORT_LINES_CTES}
SELECT file_path, row_no, features, {bits_to_int('labels')} AS code
FROM (SELECT *, {parse_numbers('cells[:-5]')} AS features, cells[-4:] AS labels FROM data_lines)
WHERE is_csv AND len(header) >= 5 AND {IS_VALID_EXAMPLE}"""

CSV_ROUND_TRIP_ROWS = """
SELECT row_id, if(isnan(COLUMNS('^i[0-9]+$')), NULL, COLUMNS('^i[0-9]+$')),
    peer_work, reflection, additional_resources, reminders
FROM indicator_rows"""
