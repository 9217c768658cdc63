"""Queries that run a streaming job over all available input and return its persisted output."""

from pyspark.sql import DataFrame, SparkSession

from nudgeworks.domain import SERVED_VERSION
from nudgeworks.jobs import release
from nudgeworks.operators.losses import PAIR_OBJECTIVES_SCHEMA, compute_pair_objectives
from nudgeworks.session import new_scratch_location, create_local_df
from nudgeworks.sources.classifier_store import load_classifier
from nudgeworks.sources.tables import (
    ACTIVITY_STEPS,
    EXPORT_FILES,
    INDICATOR_ROWS,
    NET_LAYERS,
    REGISTRY_LOG,
    SCORE_REQUESTS,
    SVM_PAIRS,
    TRAINING_RUNS,
)
from nudgeworks.streaming import approvals, ingest, learners, monitoring, serving


def serve_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream and return one response per request."""
    source_path = SCORE_REQUESTS.within(data_dir)
    model_path = SVM_PAIRS.within(data_dir)
    responses = serving.serve_requests(
        spark, source_path, model_path, *_output_and_checkpoint(spark), SERVED_VERSION
    )
    return responses.select("request_id", "status", "response_json")


def serve_promotions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per request, using the model version deployed at request time.

    The deployment history is derived from approvals and the metric gate.
    """
    history_path = new_scratch_location(spark, "serving-history")
    release.record_deployments(
        spark,
        TRAINING_RUNS.within(data_dir),
        REGISTRY_LOG.within(data_dir),
        history_path,
    )
    source_path = SCORE_REQUESTS.within(data_dir)
    model_path = SVM_PAIRS.within(data_dir)
    responses = serving.serve_deployed(
        spark, source_path, history_path, model_path, *_output_and_checkpoint(spark)
    )
    return responses.select("request_id", "model_version", "status", "codes")


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming exports into a validated, typed training table."""
    return ingest.ingest_exports(
        spark, EXPORT_FILES.within(data_dir), *_output_and_checkpoint(spark)
    )


def stream_retrain_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the linear recommender on all ingested exports and return each class pair's weights and objective."""
    output_path, checkpoint_path = _output_and_checkpoint(spark)
    model_path = ingest.retrain_on_arrival(
        spark, EXPORT_FILES.within(data_dir), output_path, checkpoint_path
    )
    if model_path is None:
        return create_local_df(spark, PAIR_OBJECTIVES_SCHEMA, [])
    return compute_pair_objectives(
        ingest.read_ingested_examples(spark, output_path),
        load_classifier(spark, model_path),
    )


def stream_endpoint_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily requests, rejections and recommended interventions per endpoint."""
    source_path = SCORE_REQUESTS.within(data_dir)
    model_path = SVM_PAIRS.within(data_dir)
    return monitoring.count_recommendations(
        spark, source_path, model_path, *_output_and_checkpoint(spark), SERVED_VERSION
    )


def stream_daily_accuracy_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served classifier's daily accuracy and check it against the metric gate."""
    source_path = INDICATOR_ROWS.within(data_dir)
    model_path = SVM_PAIRS.within(data_dir)
    return monitoring.watch_accuracy(
        spark, source_path, model_path, *_output_and_checkpoint(spark), SERVED_VERSION
    )


def stream_approved_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model group's latest approved version after applying all status changes."""
    return approvals.follow_approvals(
        spark, REGISTRY_LOG.within(data_dir), *_output_and_checkpoint(spark)
    )


def stream_classify_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each learner with the saved LSTM, using their latest 12 activity steps."""
    source_path = ACTIVITY_STEPS.within(data_dir)
    model_path = NET_LAYERS.within(data_dir)
    return learners.classify_learners(
        spark, source_path, model_path, *_output_and_checkpoint(spark)
    )


def _output_and_checkpoint(spark: SparkSession) -> tuple[str, str]:
    base_dir = new_scratch_location(spark, "stream")
    return f"{base_dir}/output", f"{base_dir}/checkpoint"
