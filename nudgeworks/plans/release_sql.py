"""DuckDB reference SQL for the training run and model registry queries."""

from nudgeworks.plans.shared_sql import REGISTRY_ENTRIES, RUN_METRICS, json_number

FLAT_METRICS = f"""
WITH families AS (
    SELECT run_id, f.key AS family, f.value AS metrics
    FROM (FROM {RUN_METRICS} WHERE json_type(report) = 'OBJECT'), LATERAL json_each(report) f WHERE f.type = 'OBJECT')
SELECT run_id, family, m.key AS metric, {json_number('m.value', '$.value')} AS metric_value,
    {json_number('m.value', '$.standard_deviation')} AS standard_deviation
FROM families, LATERAL json_each(metrics) m WHERE metric_value IS NOT NULL"""

MODEL_FILES = """
WITH files AS (SELECT run_id, unnest(artifacts, max_depth := 2) FROM training_runs),
archives AS (
    SELECT run_id, file_path,
        file_path || '!' || min(list_min(list_filter(members, lambda m: lower(m) LIKE '%.joblib'))) AS model
    FROM files GROUP BY run_id, file_path)
SELECT run_id,
    first(model ORDER BY file_path) FILTER (string_split(file_path, '/')[-1] = 'model.tar.gz') AS evaluation_model,
    ifnull(min(file_path) FILTER (file_path LIKE '%.joblib'),
        first(model ORDER BY file_path) FILTER (file_path LIKE '%.tar.gz')) AS serving_model
FROM (SELECT DISTINCT run_id FROM training_runs) LEFT JOIN archives USING (run_id) GROUP BY run_id"""

GATE_DECISIONS = f"""
SELECT run_id, model_group, accuracy, mse,
    CASE WHEN accuracy IS NOT NULL THEN accuracy >= 0.75 WHEN mse IS NOT NULL THEN mse <= 0.75 ELSE false END AS passed,
    if(passed, ['register', 'deploy'], ['register']) AS actions
FROM {RUN_METRICS}"""

MERGED_REGISTRY = f"""
SELECT e.*, accuracy, false AS is_new FROM {REGISTRY_ENTRIES} e LEFT JOIN {RUN_METRICS} USING (run_id)
UNION ALL
SELECT model_group, ifnull(highest, 0) + row_number() OVER (PARTITION BY model_group ORDER BY finished_at, run_id),
    run_id, 'Approved', accuracy, true
FROM {RUN_METRICS}
LEFT JOIN (SELECT model_group, max(model_version) AS highest FROM registry_log GROUP BY ALL) USING (model_group)
WHERE finished_at IS NOT NULL AND accuracy IS NOT NULL AND run_id NOT IN (SELECT run_id FROM registry_log)"""

_CANDIDATES = f"""(
    SELECT e.*, accuracy FROM {REGISTRY_ENTRIES} e JOIN {RUN_METRICS} USING (run_id)
    WHERE approval_status = 'Approved' AND accuracy IS NOT NULL)"""

SERVED_VERSIONS = f"""
SELECT model_group, model_version, run_id, accuracy FROM {_CANDIDATES} WHERE accuracy >= 0.75
QUALIFY row_number() OVER (PARTITION BY model_group ORDER BY model_version DESC) = 1"""

MOST_ACCURATE_VERSIONS = f"""
SELECT model_group, count(*) OVER (PARTITION BY model_group) AS n_candidates, model_version, run_id, accuracy
FROM {_CANDIDATES}
QUALIFY row_number() OVER (PARTITION BY model_group ORDER BY accuracy DESC, model_version DESC) = 1"""
