"""Reference DuckDB SQL for the evaluation queries."""

from nudgeworks.plans.shared_sql import (
    COMPATIBLE_VERSIONS,
    HOUSING_PREDICTIONS,
    LABEL_NAMES,
    ROW_HASH,
    SERVED_PREDICTIONS,
    VALID_ROWS,
    predict_linear,
)


def _scores_by(key: str, predictions: str) -> str:
    """Return SQL for accuracy and weighted F1 per ``key``. Each class's F1 is weighted by its support."""
    return f"""(
        WITH predictions AS MATERIALIZED {predictions},
        own AS (SELECT {key}, actual, count(*) AS n, count(*) FILTER (actual = predicted) AS hits
            FROM predictions GROUP BY ALL),
        given AS (SELECT {key} AS owner, predicted, count(*) AS m FROM predictions GROUP BY ALL)
        SELECT {key}, sum(n)::BIGINT AS n_rows, sum(hits) / sum(n) AS accuracy,
            sum(n * 2 * hits / (n + ifnull(m, 0))) / sum(n) AS weighted_f1
        FROM own LEFT JOIN given ON {key} IS NOT DISTINCT FROM owner AND actual = predicted GROUP BY {key})"""


_CODES_CTES = f"""predictions AS MATERIALIZED {SERVED_PREDICTIONS},
codes AS (SELECT actual AS code FROM predictions UNION SELECT predicted FROM predictions)"""

CONFUSION_MATRIX = f"""
WITH {_CODES_CTES},
cells AS (SELECT code AS actual, unnest((SELECT list(code) FROM codes)) AS predicted FROM codes)
SELECT actual, predicted, count(row_id) AS n_rows
FROM cells LEFT JOIN predictions USING (actual, predicted) GROUP BY ALL"""

CLASS_REPORT = f"""
WITH {_CODES_CTES},
counts AS (
    SELECT code, count(*) FILTER (actual = code) AS support, count(*) FILTER (predicted = code) AS given,
        count(*) FILTER (actual = predicted) AS hits
    FROM codes JOIN predictions ON code IN (actual, predicted) GROUP BY code),
scores AS (
    SELECT code, if(given = 0, 0, hits / given) AS p, if(support = 0, 0, hits / support) AS r,
        if(p + r = 0, 0, 2 * p * r / (p + r)) AS f, support AS n
    FROM counts)
SELECT code::VARCHAR AS class_name, p AS precision_score, r AS recall_score, f AS f1_score, n AS support FROM scores
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM scores HAVING count(*) > 0
UNION ALL SELECT 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)::BIGINT
    FROM scores HAVING count(*) > 0"""

INTERVENTION_SCORES = f"""
WITH bits AS (SELECT unnest({LABEL_NAMES}) AS intervention, unnest([8, 4, 2, 1]) AS bit),
judged AS (
    SELECT bit, actual & bit > 0 AS was, predicted & bit > 0 AS said
    FROM (SELECT *, unnest([8, 4, 2, 1]) AS bit FROM {SERVED_PREDICTIONS}))
SELECT intervention, count(*) FILTER (was AND said) AS true_pos, count(*) FILTER (said AND NOT was) AS false_pos,
    count(*) FILTER (was AND NOT said) AS false_neg, count(*) FILTER (NOT was AND NOT said) AS true_neg,
    ifnull(avg((was = said)::INT), 0) AS accuracy,
    ifnull(2 * true_pos / nullif(2 * true_pos + false_pos + false_neg, 0), 0) AS f1_score
FROM bits LEFT JOIN judged USING (bit) GROUP BY intervention"""

COURSE_SCORES = f"SELECT *, accuracy >= 0.75 AS passed FROM {_scores_by('course_id', SERVED_PREDICTIONS)}"

_ALL_VERSION_PREDICTIONS = predict_linear(
    VALID_ROWS, "version, row_id, actual", f"p.model_version IN {COMPATIBLE_VERSIONS}"
)

VERSION_RANKING = f"""
SELECT version AS model_version, accuracy, weighted_f1,
    (row_number() OVER (ORDER BY accuracy DESC, version DESC))::INT AS place, accuracy >= 0.75 AS passed
FROM {_scores_by('version', _ALL_VERSION_PREDICTIONS)}"""

MAJORITY_ACCURACY = f"""
WITH sides AS (SELECT actual, {ROW_HASH} < 3435973836 AS is_train FROM {VALID_ROWS}),
majority AS (SELECT actual FROM sides WHERE is_train GROUP BY actual ORDER BY count(*) DESC, actual LIMIT 1)
SELECT count(*) FILTER (is_train) AS n_train, count(*) FILTER (NOT is_train) AS n_test,
    (FROM majority) AS majority_code, avg((actual = (FROM majority))::INT) FILTER (NOT is_train) AS accuracy
FROM sides"""

MARGIN_LOSSES = f"""
WITH margins AS (
    SELECT class_a, class_b, weights, if(actual = class_a, 1, -1) * (intercept + list_dot_product(weights, x)) AS m
    FROM (FROM svm_pairs WHERE model_version = 8) LEFT JOIN {VALID_ROWS} ON actual IN (class_a, class_b))
SELECT class_a, class_b, count(m) AS n_rows, count(*) FILTER (m < 1) AS n_inside, count(*) FILTER (m < 0) AS n_wrong,
    ifnull(sum(1 - m) FILTER (m < 1), 0) AS hinge_loss, list_dot_product(weights, weights) / 2 + hinge_loss AS objective
FROM margins GROUP BY class_a, class_b, weights"""

HOUSING_ERRORS = f"""
SELECT channel, count(miss) AS n_rows, count(*) - count(miss) AS n_skipped, avg(miss * miss) AS mse
FROM (SELECT *, if(isfinite(median_house_value), predicted - median_house_value, NULL) AS miss
    FROM {HOUSING_PREDICTIONS})
GROUP BY channel"""
