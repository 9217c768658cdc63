"""Validate and score inference requests, in batch or streaming mode.

Each request stays a single row with its CSV lines in an array, so building the response needs no aggregation.
"""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nudgeworks.domain import INDICATORS, REQUEST_TYPE
from nudgeworks.functions import codes, csv_text, sql
from nudgeworks.functions.arrow import to_vector
from nudgeworks.models.pairwise import PairwiseClassifier
from nudgeworks.operators.scoring import prediction_confidences, predict_line_codes

# The payload retained for a rejected request; null for an accepted one.
REJECTED_PAYLOAD_EXPR = (
    "IF(status = 'ok', NULL, struct(content_type, request_body)) AS rejected"
)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id``, regardless of how late the duplicates arrive.

    Streams use no watermark, so every id stays in state. Streaming deduplication has no map-side step,
    so one is added here to keep a heavily duplicated request from skewing a single task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(to_vector(batch["request_id"]), return_index=True)[1]
            )

    if requests.isStreaming:
        requests = requests.mapInArrow(deduplicate_batches, requests.schema)
    return requests.dropDuplicates(["request_id"])


def parse_requests(
    requests: DataFrame, width: int | str = len(INDICATORS)
) -> DataFrame:
    """Add ``status`` and, when it is ``ok``, the parsed ``feature_rows``. ``width`` is an int or a SQL expression.

    The status is ``unsupported_type`` unless the content type is exactly text/csv, and ``bad_body`` unless the
    header is exactly i1, i2, ... up to ``width``, followed by one or more lines of ``width`` finite numbers.
    """
    is_csv = f"content_type <=> {sql.text(REQUEST_TYPE)}"
    lines = csv_text.lines(csv_text.strip_bom("request_body"))
    expected_header = f"split(concat('i', array_join(CAST(sequence(1, {width}) AS array<string>), ',i')), ',')"
    has_header = (
        f"size(lines) > 1 AND {csv_text.cells('get(lines, 0)')} = {expected_header}"
    )
    numbers = f"transform(slice(lines, 2, size(lines)), line -> {csv_text.parse_doubles(csv_text.cells('line'))})"
    is_valid = f"forall(numbers, row -> {sql.is_finite_vector('row', width)})"
    status = f"CASE WHEN NOT {is_csv} THEN 'unsupported_type' WHEN feature_rows IS NULL THEN 'bad_body' ELSE 'ok' END"
    return (
        requests.selectExpr("*", f"IF({is_csv}, {lines}, NULL) AS lines")
        .selectExpr("*", f"IF({has_header}, {numbers}, NULL) AS numbers")
        .selectExpr(
            *requests.columns,
            sql.pushdown_barrier(feature_rows=f"IF({is_valid}, numbers, NULL)"),
        )
        .selectExpr("*", f"{status} AS status")
    )


def explode_request_rows(requests: DataFrame) -> DataFrame:
    """Explode accepted requests into one typed row per line; each rejected request gets one row with ``row_no`` 0."""
    exploded = parse_requests(requests).selectExpr(
        "*", "posexplode_outer(feature_rows) AS (place, features)"
    )
    return exploded.selectExpr(
        "request_id", "coalesce(place + 1L, 0) AS row_no", "status", "features"
    )


def score_requests(requests: DataFrame, classifier: PairwiseClassifier) -> DataFrame:
    """Add ``status`` and, when it is ``ok``, the predicted ``codes`` and ``confidences`` for the request's lines.

    A request's indicator count must match the classifier's input width.
    """
    return parse_requests(requests, classifier.width).select(
        *requests.columns,
        "status",
        predict_line_codes({0: classifier}, "0", "feature_rows").alias("codes"),
        prediction_confidences(classifier, "feature_rows").alias("confidences"),
    )


def response_json(codes_col: str = "codes") -> str:
    """Return a SQL expression for the response body, a JSON list of recommendations."""
    return f"to_json(transform({codes_col}, code -> {codes.label_struct('code')}))"


def with_deployed_version(requests: DataFrame, deployments: DataFrame) -> DataFrame:
    """Add the ``model_version`` that each request's endpoint was serving when it arrived, or null.

    Deployments are converted to disjoint validity periods, so a request matches at most one. Spark broadcasts
    the periods if they are below its size threshold, and otherwise splits a hot endpoint's skewed join partition.
    """
    periods = deployments.selectExpr(
        "endpoint_name AS served_endpoint",
        "deployed_at AS since",
        "lead(deployed_at) OVER (PARTITION BY endpoint_name ORDER BY deployed_at) AS until",
        "model_version",
    )
    join_condition = expr(
        "endpoint_name = served_endpoint AND since <= received_at AND (until IS NULL OR received_at < until)"
    )
    return requests.join(periods, join_condition, "left").select(
        *requests.columns, "model_version"
    )


def replayed_requests(
    requests: DataFrame, classifiers: Mapping[int, PairwiseClassifier], *keep_cols: str
) -> DataFrame:
    """Score each request with its own ``model_version``; the status is ``no_model`` if ``classifiers`` lacks it."""
    has_model = f"model_version IN ({', '.join(map(str, classifiers)) or 'NULL'})"
    predicted = predict_line_codes(
        classifiers, "model_version", f"IF({has_model}, feature_rows, NULL)"
    )
    status = expr(f"IF({has_model}, status, 'no_model') AS status")
    width_cases = " ".join(
        f"WHEN {version} THEN {classifier.width}"
        for version, classifier in classifiers.items()
    )
    parsed = parse_requests(
        requests,
        f"CASE model_version {width_cases} END" if classifiers else len(INDICATORS),
    )
    return parsed.select(
        "request_id", "model_version", status, predicted.alias("codes"), *keep_cols
    )
