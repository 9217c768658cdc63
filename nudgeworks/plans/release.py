"""Queries on training runs and the model registry."""

from pyspark.sql import DataFrame, SparkSession

from nudgeworks.jobs import release
from nudgeworks.operators import registry
from nudgeworks.operators.artifacts import resolve_model_files
from nudgeworks.session import new_scratch_location
from nudgeworks.sources.tables import REGISTRY_LOG, TRAINING_RUNS


def flatten_metric_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested reports of all runs into a long-format metrics table."""
    base_dir = new_scratch_location(spark, "metrics")
    return release.collect_metrics(
        spark,
        TRAINING_RUNS.within(data_dir),
        f"{base_dir}/metrics",
        f"{base_dir}/quarantine",
    )


def locate_model_artifact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the evaluation and serving model artifacts for each run."""
    return resolve_model_files(TRAINING_RUNS.load(spark, data_dir))


def metric_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the metric gate to decide whether each run's model is deployed or only registered."""
    return release.gate_runs(
        spark, TRAINING_RUNS.within(data_dir), new_scratch_location(spark, "decisions")
    )


def register_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each newly evaluated run as the next version of its model group and return the registry."""
    runs_path = TRAINING_RUNS.within(data_dir)
    log_path = REGISTRY_LOG.within(data_dir)
    entries = release.register_runs(
        spark, runs_path, log_path, new_scratch_location(spark, "registry")
    )
    return entries.select(
        "model_group",
        "model_version",
        "run_id",
        "approval_status",
        "accuracy",
        "is_new",
    )


def deploy_approved_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy and return each model group's latest approved version that passes the metric gate."""
    runs_path = TRAINING_RUNS.within(data_dir)
    log_path = REGISTRY_LOG.within(data_dir)
    return release.deploy_approved(
        spark, runs_path, log_path, new_scratch_location(spark, "serving")
    )


def best_approved_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approved version with the highest reported accuracy in each model group."""
    entries = registry.get_latest_entries(REGISTRY_LOG.load(spark, data_dir))
    accuracies = release.load_run_accuracies(spark, TRAINING_RUNS.within(data_dir))
    return registry.select_most_accurate(
        registry.approved_with_accuracy(entries, accuracies)
    )
