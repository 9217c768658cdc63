"""Daily metrics for the served model: recommendation counts and accuracy against the quality gate.

Running totals are kept in the streaming state, and each micro-batch upserts the days that it changed.
"""

from pyspark.sql import DataFrame, SparkSession

from nudgeworks.domain import GATE_THRESHOLD, LABEL_COLUMNS
from nudgeworks.functions import codes
from nudgeworks.operators import requests
from nudgeworks.operators.examples import select_valid_examples
from nudgeworks.operators.metrics import passes_gate
from nudgeworks.operators.relational import aggregate_by
from nudgeworks.operators.scoring import with_actual_and_predicted
from nudgeworks.sources.classifier_store import load_classifier
from nudgeworks.sources.keyed_table import KeyedTable
from nudgeworks.sources.tables import INDICATOR_ROWS, SCORE_REQUESTS, columns_of_type
from nudgeworks.streaming.running import run_stream

_COUNT_COLUMNS = ("n_requests", "n_rejected", "n_scored", *LABEL_COLUMNS)
_DAILY_ENDPOINT_STATS_SCHEMA = f"endpoint_name string, request_date date, {columns_of_type(_COUNT_COLUMNS, 'bigint')}"
_DAILY_ACCURACY_SCHEMA = (
    "export_date date, n_rows bigint, n_correct bigint, accuracy double, passed boolean"
)


def count_recommendations(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    checkpoint: str,
    version: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each endpoint's daily counts of requests, rejections, scored lines and recommended interventions."""
    requests_df = requests.deduplicate_requests(SCORE_REQUESTS.stream(spark, source))
    scored_df = requests.score_requests(
        requests_df, load_classifier(spark, model, version)
    )
    label_count_exprs = {
        name: f"coalesce(sum(aggregate(codes, 0, (n, code) -> n + {codes.label_bit('code', index)})), 0)"
        for index, name in enumerate(LABEL_COLUMNS)
    }
    key_columns = ["endpoint_name", "request_date"]
    daily_df = aggregate_by(
        scored_df.selectExpr("*", "date(received_at) AS request_date"),
        key_columns,
        n_requests="count(*)",
        n_rejected="count_if(status <> 'ok')",
        n_scored="coalesce(sum(array_size(codes)), 0)",
        **label_count_exprs,
    )
    return _upsert_stream(
        daily_df,
        KeyedTable(spark, output, _DAILY_ENDPOINT_STATS_SCHEMA, key_columns),
        checkpoint,
        every,
    )


def watch_accuracy(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    checkpoint: str,
    version: int | None = None,
    threshold: float = GATE_THRESHOLD,
    every: str | None = None,
) -> DataFrame:
    """Track the served classifier's daily accuracy on labelled rows, and flag days that fail the quality gate."""
    examples_df = select_valid_examples(
        INDICATOR_ROWS.stream(spark, source), "date(exported_at) AS export_date"
    )
    predictions_df = with_actual_and_predicted(
        examples_df, load_classifier(spark, model, version), "export_date"
    )
    counts_df = aggregate_by(
        predictions_df,
        ["export_date"],
        n_rows="count(*)",
        n_correct="count_if(actual = predicted)",
    )
    daily_df = counts_df.selectExpr(
        "*", "n_correct / n_rows AS accuracy", f"{passes_gate(threshold)} AS passed"
    )
    return _upsert_stream(
        daily_df,
        KeyedTable(spark, output, _DAILY_ACCURACY_SCHEMA, ["export_date"]),
        checkpoint,
        every,
    )


def _upsert_stream(
    totals_df: DataFrame, table: KeyedTable, checkpoint: str, every: str | None
) -> DataFrame:
    writer = totals_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    run_stream(totals_df.sparkSession, writer, checkpoint, every)
    return table.read()
