"""DuckDB reference SQL for the scoring queries."""

from nudgeworks.plans.shared_sql import (
    EXPORT_LINES_CTES,
    FINITE_ROWS,
    COMPATIBLE_VERSIONS,
    HOUSING_PREDICTIONS,
    INDICATOR_NAMES,
    REGISTRY_ENTRIES,
    REQUEST_LINES_CTES,
    predict_linear,
    cells_by_name,
    parse_numbers,
    response_json,
    predict_by_vote,
)

ROW_RECOMMENDATIONS = f"""
SELECT row_id, predicted, n_votes, (predicted // 8)::VARCHAR AS peer_work, (predicted // 4 % 2)::VARCHAR AS reflection,
    (predicted // 2 % 2)::VARCHAR AS additional_resources, (predicted % 2)::VARCHAR AS reminders
FROM indicator_rows LEFT JOIN {predict_linear(FINITE_ROWS, 'row_id')} USING (row_id)"""

KERNEL_PREDICTIONS = f"""
WITH ballots AS (
    SELECT model_name, row_id, class_a, class_b,
        intercept + ifnull(list_sum(list_transform(vectors, lambda v, k: coefs[k] * if(kernel = 'rbf',
            exp(-gamma * list_distance(v, x) ** 2),
            (gamma * list_dot_product(v, x)) ** poly_degree))), 0) AS margin
    FROM {FINITE_ROWS} JOIN kernel_pairs ON kernel IN ('rbf', 'poly'))
SELECT model_name, row_id, predicted FROM {predict_by_vote('ballots', 'model_name, row_id')}"""

LINE_RESPONSES = f"""
WITH {EXPORT_LINES_CTES},
checked AS MATERIALIZED (
    SELECT *,
        CASE WHEN cells IS NULL THEN 'malformed' WHEN list_count(x) < 11 THEN 'bad_indicators' ELSE 'ok' END AS status
    FROM (SELECT file_path, row_no, cells, {parse_numbers(cells_by_name(INDICATOR_NAMES))} AS x FROM data_lines WHERE is_csv)),
accepted AS (SELECT file_path, row_no, x FROM checked WHERE status = 'ok')
SELECT file_path, row_no, status, {response_json('predicted')} AS response_json
FROM checked LEFT JOIN {predict_linear('accepted', 'file_path, row_no')} USING (file_path, row_no)"""

REQUEST_ROWS = f"""
WITH {REQUEST_LINES_CTES}
SELECT request_id, row_no, status, x AS features FROM request_lines
UNION ALL SELECT request_id, 0, status, NULL FROM requests WHERE status <> 'ok'"""

REPLAYED_RESPONSES = f"""
WITH {REQUEST_LINES_CTES},
versioned AS MATERIALIZED (
    SELECT request_id, model_version, if(model_version IN {COMPATIBLE_VERSIONS}, status, 'no_model') AS status
    FROM requests r ASOF LEFT JOIN deployments d
        ON r.endpoint_name = d.endpoint_name AND r.received_at >= d.deployed_at),
accepted AS (FROM body_lines JOIN versioned USING (request_id) WHERE status = 'ok'),
answers AS (
    SELECT request_id, list(predicted ORDER BY row_no) AS codes
    FROM {predict_linear('accepted', 'request_id, row_no', 'p.model_version = r.model_version')} GROUP BY request_id)
FROM versioned LEFT JOIN answers USING (request_id)"""

PROMOTED_RECOMMENDATIONS = f"""
WITH target AS (
    SELECT ifnull(max(model_version), 8) FROM {REGISTRY_ENTRIES}
    WHERE model_group = 'interventions' AND approval_status = 'Approved' AND model_version IN {COMPATIBLE_VERSIONS})
SELECT row_id, a.predicted AS old_code, b.predicted AS code, if(old_code = code, 8, b.version) AS set_by_version
FROM {predict_linear(FINITE_ROWS, 'row_id')} a
JOIN {predict_linear(FINITE_ROWS, 'row_id, version', 'p.model_version = (FROM target)')} b USING (row_id)"""

HOUSE_VALUES = f"SELECT block_id, predicted FROM {HOUSING_PREDICTIONS}"
