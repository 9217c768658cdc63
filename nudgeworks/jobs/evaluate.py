"""Jobs that measure a stored model on held-out rows and write ``evaluation.json`` for the gate."""

import json

from pyspark.sql import DataFrame, SparkSession

from nudgeworks.domain import HOUSING_TARGET
from nudgeworks.functions import sql
from nudgeworks.jobs.inputs import Examples, read_examples
from nudgeworks.models.pairwise import StoredClassifier
from nudgeworks.operators import scoring
from nudgeworks.operators.relational import aggregate_by
from nudgeworks.operators.reports import build_metric_report
from nudgeworks.session import checkpoint_to_shared_dir, create_local_df
from nudgeworks.sources import storage
from nudgeworks.sources.classifier_store import load_sharded_classifier
from nudgeworks.sources.network_store import load_housing_network
from nudgeworks.sources.tables import HOUSING_BLOCKS

REPORT_FILE = "evaluation.json"
_EVALUATION_SCHEMA = "n_rows bigint, n_skipped bigint, n_correct bigint, accuracy double, report_json string"


def evaluate_classifier(
    spark: SparkSession,
    model: str,
    test: str,
    report: str,
    version: int | None = None,
    layout: str = "first",
    n_indicators: int | None = None,
) -> DataFrame:
    """Compute a saved classifier's exact-match accuracy across all interventions and write the report."""
    with read_examples(spark, test, layout, n_indicators) as examples:
        return report_accuracy(
            examples,
            load_sharded_classifier(spark, model, version, examples.width),
            report,
        )


def report_accuracy(
    examples: Examples, classifier: StoredClassifier, report: str
) -> DataFrame:
    """Compute a classifier's accuracy on the valid examples, write the report and return it with row counts."""
    spark = examples.rows.sparkSession
    input_df = examples.rows.selectExpr(
        f"IF({examples.is_usable}, features, NULL) AS features", "code"
    )
    matches_df = scoring.with_predicted_code(input_df, classifier).selectExpr(
        "predicted = code AS is_hit"
    )
    n_total, n_scored, n_correct = matches_df.selectExpr(
        "count(*)", "count(is_hit)", "count_if(is_hit)"
    ).first()
    accuracy = n_correct / n_scored if n_scored else None
    payload = build_metric_report("accuracy", accuracy)
    storage.write_json(spark, f"{report}/{REPORT_FILE}", payload)
    return create_local_df(
        spark,
        _EVALUATION_SCHEMA,
        [(n_scored, n_total - n_scored, n_correct, accuracy, json.dumps(payload))],
    )


def evaluate_housing(
    spark: SparkSession, model: str, source: str, report: str
) -> DataFrame:
    """Compute a saved housing network's mean squared error per channel and write the test MSE to the report."""
    predictions_df = scoring.with_house_values(
        HOUSING_BLOCKS.read(spark, source), load_housing_network(spark, model)
    )
    squared_error = f"IF({sql.is_finite(HOUSING_TARGET)}, pow(predicted - {HOUSING_TARGET}, 2), NULL)"
    errors_df = predictions_df.selectExpr("channel", f"{squared_error} AS error")
    metrics_df = checkpoint_to_shared_dir(
        aggregate_by(
            errors_df,
            ["channel"],
            n_rows="count(error)",
            n_skipped="count(*) - count(error)",
            mse="avg(error)",
        )
    )
    test_metrics = metrics_df.filter("channel = 'test'").first()
    storage.write_json(
        spark,
        f"{report}/{REPORT_FILE}",
        build_metric_report("mse", test_metrics.mse if test_metrics else None),
    )
    return metrics_df
