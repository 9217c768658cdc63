"""DuckDB reference SQL for the output of the streaming queries once all input is processed."""

from nudgeworks.plans.shared_sql import (
    EXPORT_LINES_CTES,
    INDICATOR_NAMES,
    LABEL_NAMES,
    REGISTRY_ENTRIES,
    REQUEST_LINES_CTES,
    RUN_METRICS,
    SERVED_PREDICTIONS,
    IS_VALID_EXAMPLE,
    bits_to_int,
    parse_cells,
    predict_linear,
    cells_by_name,
    parse_numbers,
    response_json,
)

_RESPONSES_CTES = f"""{REQUEST_LINES_CTES},
answers AS (
    SELECT request_id, list(predicted ORDER BY row_no) AS codes
    FROM {predict_linear('request_lines', 'request_id, row_no')} GROUP BY request_id),
answered AS (FROM requests LEFT JOIN answers USING (request_id))"""

REQUEST_RESPONSES = f"""
WITH {_RESPONSES_CTES}
SELECT request_id, status,
    '[' || array_to_string(list_transform(codes, lambda c: {response_json('c')}), ',') || ']' AS response_json
FROM answered"""

PROMOTED_RESPONSES = f"""
WITH {REQUEST_LINES_CTES},
standing AS (
    SELECT request_id, model_version, run_id, approval_status
    FROM bodies JOIN registry_log ON changed_at <= received_at AND model_group = 'interventions'
    QUALIFY row_number() OVER (PARTITION BY request_id, model_version ORDER BY changed_at DESC, change_id DESC) = 1),
served AS (
    SELECT request_id, max(model_version) AS model_version FROM standing JOIN {RUN_METRICS} USING (run_id)
    WHERE approval_status = 'Approved' AND accuracy >= 0.75 GROUP BY request_id),
widths AS (
    SELECT model_version, max(len(weights)) AS n FROM svm_pairs GROUP BY ALL HAVING min(len(weights)) = n),
shapes AS (
    SELECT request_id, max(len(x)) AS n_numbers FROM body_lines GROUP BY request_id
    HAVING min(ifnull(list_count(x), 0)) = n_numbers),
judged AS MATERIALIZED (
    SELECT request_id, model_version, CASE
        WHEN n IS NULL THEN 'no_model'
        WHEN content_type IS DISTINCT FROM 'text/csv' THEN 'unsupported_type'
        WHEN n_numbers = n AND {parse_cells('lines[1]')} = list_transform(range(1, n + 1), lambda k: 'i' || k) THEN 'ok'
        ELSE 'bad_body' END AS status
    FROM bodies LEFT JOIN served USING (request_id) LEFT JOIN widths USING (model_version)
    LEFT JOIN shapes USING (request_id)),
accepted AS (FROM body_lines JOIN judged USING (request_id) WHERE status = 'ok'),
answers AS (
    SELECT request_id, list(predicted ORDER BY row_no) AS codes
    FROM {predict_linear('accepted', 'request_id, row_no', 'p.model_version = r.model_version')} GROUP BY request_id)
FROM judged LEFT JOIN answers USING (request_id)"""

DAILY_ENDPOINT_STATS = f"""
WITH {_RESPONSES_CTES}
SELECT endpoint_name, received_at::DATE AS request_date, count(DISTINCT request_id) AS n_requests,
    count(*) FILTER (status <> 'ok') AS n_rejected, count(code) AS n_scored,
    count(*) FILTER (code & 8 > 0) AS peer_work, count(*) FILTER (code & 4 > 0) AS reflection,
    count(*) FILTER (code & 2 > 0) AS additional_resources, count(*) FILTER (code & 1 > 0) AS reminders
FROM (SELECT *, unnest(ifnull(codes, [NULL])) AS code FROM answered) GROUP BY ALL"""

INGESTED_EXAMPLES = f"""
WITH {EXPORT_LINES_CTES}
SELECT file_path, row_no, features, {bits_to_int('labels')} AS code
FROM (SELECT *, {parse_numbers(cells_by_name(INDICATOR_NAMES))} AS features, {cells_by_name(LABEL_NAMES)} AS labels
    FROM data_lines)
WHERE is_csv AND {IS_VALID_EXAMPLE}"""

DAILY_ACCURACY = f"""
SELECT exported_at::DATE AS export_date, count(*) AS n_rows, count(*) FILTER (actual = predicted) AS n_correct,
    n_correct / n_rows AS accuracy, accuracy >= 0.75 AS passed
FROM {SERVED_PREDICTIONS} GROUP BY export_date"""

APPROVED_VERSIONS = f"""
SELECT model_group, count(*) AS n_versions, count(*) FILTER (approved) AS n_approved,
    max(e.model_version) FILTER (approved) AS model_version,
    arg_max(run_id, e.model_version) FILTER (approved) AS run_id
FROM (SELECT *, approval_status = 'Approved' AS approved FROM {REGISTRY_ENTRIES}) e GROUP BY model_group"""
