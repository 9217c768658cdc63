"""Queries that evaluate the stored models on labelled data."""

from pyspark.sql import DataFrame, SparkSession

from nudgeworks.domain import SERVED_VERSION
from nudgeworks.jobs import evaluate
from nudgeworks.operators import losses, metrics, scoring
from nudgeworks.operators.examples import select_valid_examples
from nudgeworks.operators.sequences import filter_valid_samples
from nudgeworks.operators.splits import hash_split
from nudgeworks.plans.scoring import load_served_classifier
from nudgeworks.session import new_scratch_location, repartition_small_scan
from nudgeworks.sources.classifier_store import (
    filter_versions_by_width,
    read_pairs,
    map_classifiers,
)
from nudgeworks.sources.network_store import load_sequence_classifier
from nudgeworks.sources.tables import (
    HOUSING_BLOCKS,
    INDICATOR_ROWS,
    KERNEL_PAIRS,
    NET_LAYERS,
    SEQUENCE_SAMPLES,
    SVM_PAIRS,
)


def evaluate_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the served classifier on the indicator table and return its accuracy and JSON report."""
    model_location = SVM_PAIRS.within(data_dir)
    test_location = INDICATOR_ROWS.within(data_dir)
    return evaluate.evaluate_classifier(
        spark,
        model_location,
        test_location,
        new_scratch_location(spark, "evaluation"),
        SERVED_VERSION,
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each pair of actual and predicted intervention combinations."""
    return metrics.with_empty_cells(_served_confusion_counts(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per class code, with macro and weighted averages."""
    return metrics.class_report(_served_confusion_counts(spark, data_dir))


def intervention_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binary classification metrics for each of the four interventions."""
    return metrics.intervention_scores(_served_confusion_counts(spark, data_dir))


def evaluate_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served classifier's accuracy, weighted F1 and quality gate result per course."""
    scores = metrics.summary_scores(
        _served_confusion_counts(spark, data_dir, "course_id"), "course_id"
    )
    return scores.selectExpr("*", f"{metrics.passes_gate()} AS passed")


def version_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all stored versions compatible with the current indicators in one pass and rank them by accuracy."""
    examples = repartition_small_scan(
        _load_examples(spark, data_dir, "row_id"), "row_id"
    )
    scores = map_classifiers(
        filter_versions_by_width(read_pairs(spark, SVM_PAIRS.within(data_dir))),
        "model_version",
        lambda classifiers, _: metrics.version_scores(examples, classifiers),
    )
    return metrics.ranked_versions(scores)


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of always predicting the majority class, the baseline any model must beat."""
    return metrics.majority_accuracy(
        hash_split(_load_examples(spark, data_dir, "row_id"), "row_id")
    )


def margin_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served classifier's training loss per class pair on current data, to detect stale boundaries."""
    examples = repartition_small_scan(
        _load_examples(spark, data_dir, "row_id"), "row_id"
    )
    report = losses.compute_margin_losses(
        examples, load_served_classifier(spark, data_dir)
    )
    return report.drop("weights", "intercept")


def estimate_kernel_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each kernel classifier's accuracy to within one percentage point, using a bounded-size sample."""
    examples = _load_examples(spark, data_dir, "row_id")
    return map_classifiers(
        read_pairs(spark, KERNEL_PAIRS.within(data_dir)),
        "model_name",
        lambda classifiers, _: metrics.estimated_accuracy(examples, classifiers),
    )


def housing_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored housing network's mean squared error per channel."""
    model_location = NET_LAYERS.within(data_dir)
    blocks_location = HOUSING_BLOCKS.within(data_dir)
    return evaluate.evaluate_housing(
        spark,
        model_location,
        blocks_location,
        new_scratch_location(spark, "housing-evaluation"),
    )


def sequence_batch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored LSTM's loss and accuracy per channel, as its training loop reports them."""
    samples = repartition_small_scan(
        filter_valid_samples(SEQUENCE_SAMPLES.load(spark, data_dir)), "sample_id"
    )
    return losses.compute_batch_losses(
        samples, load_sequence_classifier(spark, NET_LAYERS.within(data_dir))
    )


def _load_examples(spark: SparkSession, data_dir: str, *keep_cols: str) -> DataFrame:
    return select_valid_examples(INDICATOR_ROWS.load(spark, data_dir), *keep_cols)


def _served_confusion_counts(
    spark: SparkSession, data_dir: str, *keys: str
) -> DataFrame:
    predictions = scoring.with_actual_and_predicted(
        _load_examples(spark, data_dir, *keys),
        load_served_classifier(spark, data_dir),
        *keys,
    )
    return metrics.confusion_counts(predictions, *keys)
