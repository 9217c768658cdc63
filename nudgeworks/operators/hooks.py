"""Score requests with user-defined hooks for model loading, parsing, prediction and response serialization.

Steps without a hook behave as in the standard endpoint, so by default requests are parsed and responses
serialized in the JVM. Prediction runs once per batch, over the rows of all its requests.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nudgeworks.domain import INDICATORS, REQUEST_TYPE
from nudgeworks.functions.arrow import from_ragged, to_ragged, restore_nulls
from nudgeworks.operators.requests import parse_requests, response_json
from nudgeworks.sources import storage
from nudgeworks.sources.classifier_store import load_classifier


class UnsupportedContentTypeError(ValueError):
    """Raised by a parse hook for an unsupported content type."""


@dataclass(frozen=True)
class Hooks:
    """Optional overrides for each inference step.

    - ``load`` is called with the model URI once per task, so the model need not be picklable. With this hook,
      requests have ``width`` indicators. By default a stored classifier is loaded and its width is used.
    - ``parse`` converts a body and its content type to a sequence of rows, or rejects them by raising ``ValueError``.
    - ``predict`` takes the rows of multiple requests as one array, plus the model, and returns one result per row.
      By default the results are the class codes from ``model.predict(rows)``.
    - ``respond`` serializes one request's list of results to text. By default class codes are decoded to
      recommendations, and results from a ``predict`` hook are written as a JSON list.

    Any other error fails the task, so a bug or an outage is never recorded as a request's final response.
    """

    load: Callable[[str], Any] | None = None
    parse: Callable[[str | None, str | None], Sequence] | None = None
    predict: Callable[[np.ndarray, Any], Sequence] | None = None
    respond: Callable[[list], str] | None = None
    width: int = len(INDICATORS)


def score_with_hooks(
    requests: DataFrame, hooks: Hooks, model_path: str, version: int | None = None
) -> DataFrame:
    """Score batch or streaming requests, returning ``request_id``, ``status``, ``response_json`` and ``error``."""
    uri = storage.to_absolute_uri(requests.sparkSession, model_path)
    stored_model = (
        None
        if hooks.load
        else load_classifier(requests.sparkSession, model_path, version, width=None)
    )
    width = hooks.width if hooks.load else stored_model.width
    returns_codes = not (hooks.predict or hooks.respond)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = hooks.load(uri) if hooks.load else stored_model
        for batch in filter(len, batches):
            if hooks.parse:
                statuses, errors, accepted, rows, lengths = _parse_request_batch(
                    hooks.parse, batch
                )
            else:
                statuses = batch["status"]
                errors = batch["error"]
                accepted = batch["feature_rows"]
                rows, lengths = to_ragged(accepted, width)
            predictions = (
                []
                if not len(rows)
                else (
                    hooks.predict(rows, model) if hooks.predict else model.predict(rows)
                )
            )
            if returns_codes:
                responses = from_ragged(np.asarray(predictions, np.int32), lengths)
            else:
                responses = _serialize_responses(hooks, predictions, lengths)
            columns = [
                batch["request_id"],
                statuses,
                restore_nulls(accepted, responses),
                errors,
            ]
            yield pa.record_batch(columns, ["request_id", "status", "answer", "error"])

    inputs = requests.select("request_id", "content_type", "request_body")
    if not hooks.parse:
        error_expr = f"""CASE status
            WHEN 'unsupported_type' THEN 'Requests must be {REQUEST_TYPE}'
            WHEN 'bad_body' THEN 'The body must be the header i1 to i{width} and lines of {width} finite numbers'
        END AS error"""
        inputs = parse_requests(inputs, width).selectExpr(
            "request_id", "status", error_expr, "feature_rows"
        )
    schema = f"request_id bigint, status string, answer {'array<int>' if returns_codes else 'string'}, error string"
    response_expr = (
        f"{response_json('answer') if returns_codes else 'answer'} AS response_json"
    )
    return inputs.mapInArrow(score_batches, schema).selectExpr(
        "request_id", "status", response_expr, "error"
    )


def _parse_request_batch(
    parse: Callable, batch: pa.RecordBatch
) -> tuple[pa.Array, pa.Array, pa.Array, np.ndarray, np.ndarray]:
    """Return statuses, errors and row counts (null if rejected), then the accepted requests' rows and lengths."""
    outcomes, parsed_bodies = [], []
    for body, content_type in zip(
        batch["request_body"].to_pylist(), batch["content_type"].to_pylist()
    ):
        try:
            parsed_bodies.append(parse(body, content_type))
            outcomes.append(("ok", None, len(parsed_bodies[-1])))
        except ValueError as error:
            outcomes.append(
                (
                    (
                        "unsupported_type"
                        if isinstance(error, UnsupportedContentTypeError)
                        else "bad_body"
                    ),
                    str(error),
                    None,
                )
            )
    columns = (
        pa.array(column, dtype)
        for column, dtype in zip(zip(*outcomes), (pa.string(), pa.string(), pa.int64()))
    )
    return (
        *columns,
        np.concatenate([*filter(len, parsed_bodies)] or [[]]),
        np.array(list(map(len, parsed_bodies)), np.int64),
    )


def _serialize_responses(
    hooks: Hooks, predictions: Sequence, lengths: np.ndarray
) -> pa.Array:
    results = (
        predictions.tolist()
        if isinstance(predictions, np.ndarray)
        else list(predictions)
    )
    if len(results) != lengths.sum():
        raise TypeError(
            f"The predict hook returned {len(results)} results for {lengths.sum()} rows"
        )
    serialize = hooks.respond or (
        lambda values: json.dumps(values, separators=(",", ":"))
    )
    return pa.array(
        [
            serialize(results[start:end])
            for start, end in pairwise([0, *lengths.cumsum()])
        ],
        pa.string(),
    )
