"""Reference DuckDB SQL for the preparation queries."""

from nudgeworks.plans.shared_sql import (
    FINITE_ROWS,
    LABELS,
    ROW_HASH,
    VALID_ROWS,
    bits_to_int,
    all_match,
    response_json,
)

ENCODED_LABELS = f"""
SELECT row_id, if(problem IS NULL, array_to_string(labels, ''), NULL) AS bits,
    if(problem IS NULL, {bits_to_int('labels')}, NULL) AS code, problem
FROM (
    SELECT row_id, {LABELS} AS labels, CASE
        WHEN list_count({LABELS}) < 4 THEN 'null_label' WHEN NOT {all_match(LABELS, 'v IN (0, 1)')} THEN 'not_binary'
    END AS problem FROM indicator_rows)"""

DECODED_CODES = f"""
SELECT code::INT AS code, lpad(bin(code), 4, '0') AS bits, bin(code) AS short_bits, {response_json('code')} AS label_json,
    count(row_id) AS n_rows
FROM range(16) codes(code) LEFT JOIN ({ENCODED_LABELS}) USING (code) GROUP BY code"""

HASH_SPLIT = f"""
SELECT row_id, {ROW_HASH} AS hash_value, if(hash_value < 3435973836, 'train', 'test') AS split FROM indicator_rows"""

STRATIFIED_FOLDS = f"""
WITH usable AS (SELECT row_id, actual AS code, min(row_id) OVER (PARTITION BY actual) AS first_id FROM {VALID_ROWS}),
dealt AS (SELECT code, (row_number() OVER (ORDER BY first_id, row_id) - 1) % 5 AS fold FROM usable),
seats AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY fold) AS seat FROM dealt),
queue AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY row_id) AS seat FROM usable)
SELECT row_id, code, fold::INT AS fold FROM queue JOIN seats USING (code, seat)"""

RESOLVED_GRID = f"""
WITH grid AS (
    SELECT n::INT AS grid_no, [0.1, 1, 10, 100][n // 18 + 1]::DOUBLE AS c, [2, 3, 4][n // 6 % 3 + 1] AS degree,
        ['scale', 'auto'][n // 3 % 2 + 1] AS gamma, ['linear', 'rbf', 'poly'][n % 3 + 1] AS kernel
    FROM range(72) numbers(n)),
cells AS (SELECT unnest(x) AS cell FROM {VALID_ROWS})
SELECT *,
    CASE WHEN kernel = 'linear' THEN NULL WHEN gamma = 'auto' THEN 1 / 11
        ELSE (SELECT ifnull(1 / (11 * nullif(var_pop(cell), 0)), 1) FROM cells) END AS gamma_value,
    min(grid_no) OVER (
        PARTITION BY c, kernel, if(kernel = 'linear', '', gamma), if(kernel = 'poly', degree, 0)) AS same_as
FROM grid"""

QUADRATIC_FEATURES = f"""
SELECT row_id, flatten(list_transform(range(1, 12), lambda j:
    list_transform(range(j, 12), lambda k: x[j] * x[k] / 11 * if(j < k, sqrt(2), 1)))) AS features
FROM {FINITE_ROWS}"""

_HAS_VALID_STEPS = f"len(x) > 0 AND {all_match('x', 'len(s) = 4 AND ' + all_match('s', 'isfinite(v)'), 's')}"

SEQUENCE_SHAPES = f"""
SELECT channel, count(*) AS n_samples,
    min(ifnull(len(x), 0))::INT AS min_steps, max(ifnull(len(x), 0))::INT AS max_steps,
    min(list_min(widths))::INT AS min_width, max(list_max(widths))::INT AS max_width,
    count(*) FILTER (usable) AS n_usable, (count(DISTINCT y) FILTER (usable))::INT AS n_classes
FROM (SELECT *, list_transform(x, lambda s: len(s)) AS widths, {_HAS_VALID_STEPS} AND y BETWEEN 0 AND 3 AS usable
    FROM sequence_samples)
GROUP BY channel"""

SEQUENCE_SUMMARIES = f"""
SELECT sample_id, len(x)::INT AS n_steps, list_transform(tracks, lambda t: t[-1]) AS last_values,
    list_transform(tracks, lambda t: list_avg(t)) AS mean_values,
    list_transform(tracks, lambda t: list_min(t)) AS min_values,
    list_transform(tracks, lambda t: list_max(t)) AS max_values,
    list_transform(tracks, lambda t: t[-1] - t[1]) AS change_values
FROM (SELECT *, list_transform([1, 2, 3, 4], lambda k: list_transform(x, lambda s: s[k]::DOUBLE)) AS tracks
    FROM sequence_samples WHERE {_HAS_VALID_STEPS})"""

LEARNER_SEQUENCES = f"""
WITH steps AS (
    SELECT DISTINCT * FROM activity_steps
    WHERE learner_id IS NOT NULL AND recorded_at IS NOT NULL
        AND len(readings) = 4 AND {all_match('readings', 'isfinite(v)')}),
placed AS (SELECT *, row_number() OVER (PARTITION BY learner_id ORDER BY recorded_at, step_id) - 1 AS place FROM steps)
SELECT learner_id, place // 12 AS sequence_no, count(*)::INT AS n_steps, arg_min(step_id, place) AS first_step_id,
    list(readings ORDER BY place) AS x
FROM placed GROUP BY learner_id, sequence_no"""
