"""Queries that run inference with saved models."""

from pyspark.sql import DataFrame, SparkSession

from nudgeworks.domain import SERVED_VERSION
from nudgeworks.functions import sql
from nudgeworks.jobs import score
from nudgeworks.models.pairwise import PairwiseClassifier
from nudgeworks.operators import requests, scoring
from nudgeworks.operators.examples import select_finite_features
from nudgeworks.session import new_scratch_location, repartition_small_scan
from nudgeworks.sources.classifier_store import (
    load_classifier,
    read_pairs,
    map_classifiers,
)
from nudgeworks.sources.network_store import (
    load_housing_network,
    load_sequence_classifier,
)
from nudgeworks.sources.tables import (
    DEPLOYMENTS,
    EXPORT_FILES,
    HOUSING_BLOCKS,
    INDICATOR_ROWS,
    KERNEL_PAIRS,
    NET_LAYERS,
    REGISTRY_LOG,
    SCORE_REQUESTS,
    SEQUENCE_SAMPLES,
    SVM_PAIRS,
)


def load_served_classifier(spark: SparkSession, data_dir: str) -> PairwiseClassifier:
    """Load the served version of the linear classifier."""
    return load_classifier(spark, SVM_PAIRS.within(data_dir), SERVED_VERSION)


def score_indicator_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served classifier's recommendation for each indicator row."""
    return scoring.recommend(
        INDICATOR_ROWS.load(spark, data_dir), load_served_classifier(spark, data_dir)
    )


def score_kernel_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a class code with each saved kernel classifier for every row with finite indicators."""
    features_df = repartition_small_scan(
        select_finite_features(INDICATOR_ROWS.load(spark, data_dir), "row_id"), "row_id"
    )
    return map_classifiers(
        read_pairs(spark, KERNEL_PAIRS.within(data_dir)),
        "model_name",
        lambda classifiers, _: scoring.predict_per_classifier(
            features_df, classifiers, "model_name", "string"
        ),
    )


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served classifier's class probabilities and most likely intervention combination per row."""
    features_df = repartition_small_scan(
        select_finite_features(INDICATOR_ROWS.load(spark, data_dir), "row_id"), "row_id"
    )
    scored_df = features_df.select(
        "row_id", scoring.class_probabilities(load_served_classifier(spark, data_dir))
    )
    return scored_df.selectExpr("*", f"{sql.argmax('probabilities')} AS top_code")


def batch_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a JSON recommendation or a rejection reason for each line of the CSV exports."""
    output_path = new_scratch_location(spark, "responses")
    return score.transform_files(
        spark,
        EXPORT_FILES.within(data_dir),
        SVM_PAIRS.within(data_dir),
        output_path,
        SERVED_VERSION,
    )


def parse_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and parse logged requests into typed feature rows, with one row per rejected request."""
    return requests.explode_request_rows(
        requests.deduplicate_requests(SCORE_REQUESTS.load(spark, data_dir))
    )


def score_with_user_hooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score logged requests using pluggable load, parse and predict hooks."""
    return score.answer_requests(
        spark,
        SCORE_REQUESTS.within(data_dir),
        SVM_PAIRS.within(data_dir),
        SERVED_VERSION,
    )


def replay_requests_as_deployed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each logged request against the model version deployed to its endpoint at request time."""
    return score.replay_requests(
        spark,
        *(table.within(data_dir) for table in (SCORE_REQUESTS, DEPLOYMENTS, SVM_PAIRS)),
    )


def rescore_on_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the recommendations table after the latest approved version replaces the served one."""
    input_paths = (
        table.within(data_dir) for table in (INDICATOR_ROWS, REGISTRY_LOG, SVM_PAIRS)
    )
    return score.refresh_recommendations(
        spark, *input_paths, new_scratch_location(spark, "recommendations")
    )


def predict_housing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each block's house value with the saved housing network."""
    network = load_housing_network(spark, NET_LAYERS.within(data_dir))
    return scoring.with_house_values(
        HOUSING_BLOCKS.load(spark, data_dir), network
    ).select("block_id", "predicted")


def classify_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved LSTM's logits and predicted class for each variable-length sample."""
    classifier = load_sequence_classifier(spark, NET_LAYERS.within(data_dir))
    samples = repartition_small_scan(
        SEQUENCE_SAMPLES.load(spark, data_dir), "sample_id"
    )
    return scoring.with_sequence_classes(samples, classifier).select(
        "sample_id", "logits", "predicted"
    )
