"""Jobs that apply the release gate to evaluated runs, register their models and deploy them.

Outputs are keyed tables, so every job is safe to rerun or restart.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from nudgeworks.domain import (
    APPROVED,
    GATE_THRESHOLD,
    MODEL_GROUP,
    REQUEST_TYPE,
    RESPONSE_TYPE,
)
from nudgeworks.functions import sql
from nudgeworks.operators import registry as versions
from nudgeworks.operators import reports
from nudgeworks.operators.registry import ENTRY_KEY
from nudgeworks.session import checkpoint_to_shared_dir
from nudgeworks.sources import storage
from nudgeworks.sources.keyed_table import KeyedTable
from nudgeworks.sources.tables import ARTIFACTS_TYPE, REGISTRY_LOG, TRAINING_RUNS


def metric_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of per-run metrics in long format."""
    schema = "run_id bigint, family string, metric string, metric_value double, standard_deviation double"
    return KeyedTable(spark, path, schema, ["run_id", "family", "metric"])


def registry_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of model versions and serving metadata. ``is_new`` flags versions not in the registry log."""
    schema = (
        "model_group string, model_version bigint, run_id bigint, approval_status string, accuracy double, "
        f"is_new boolean, report_json string, artifacts {ARTIFACTS_TYPE}, request_type string, response_type string"
    )
    return KeyedTable(spark, path, schema, ENTRY_KEY)


def serving_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table holding the deployed version of each model group."""
    schema = "model_group string, model_version bigint, run_id bigint, accuracy double"
    return KeyedTable(spark, path, schema, ["model_group"])


def serving_history(spark: SparkSession, path: str) -> KeyedTable:
    """Return the timestamped deployment history of each model group. A null version means nothing is deployed."""
    schema = "model_group string, since timestamp_ntz, model_version bigint"
    return KeyedTable(spark, path, schema, ["model_group", "since"])


def load_run_accuracies(
    spark: SparkSession, runs: str, *extra_columns: str
) -> DataFrame:
    """Return one row per run with its ``accuracy`` and ``extra_columns``. Reports are read once, eagerly."""
    with reports.report_parsing_context(spark):
        return checkpoint_to_shared_dir(
            reports.extract_run_accuracies(
                TRAINING_RUNS.read(spark, runs), *extra_columns
            )
        )


def collect_metrics(
    spark: SparkSession, runs: str, metrics: str, quarantine: str
) -> DataFrame:
    """Merge all run reports into a long-format metrics table, and quarantine reports that are not valid JSON."""
    runs_df = TRAINING_RUNS.read(spark, runs)
    table = metric_table(spark, metrics)
    with reports.report_parsing_context(spark):
        storage.write_table(reports.find_malformed_reports(runs_df), quarantine)
        table.merge(reports.flatten_metrics(runs_df))
    return table.read()


def gate_runs(
    spark: SparkSession,
    runs: str,
    decisions: str,
    metric_path: str | None = None,
    comparison: str | None = None,
    threshold: float = GATE_THRESHOLD,
) -> DataFrame:
    """Decide whether each run's model is only registered or also deployed, and save the decisions.

    By default, accuracy must be at least the threshold or, as a fallback, squared error must be at most the threshold.
    Setting ``metric_path`` (e.g. ``regression_metrics.mse.value``) or ``comparison`` applies a single rule instead,
    which compares that metric (default: accuracy) to the threshold with that operator (default: ``>=``).
    """
    rules = reports.release_rules(threshold)
    if metric_path is not None or comparison is not None:
        rules = [
            reports.ReleaseRule(
                "metric_value",
                metric_path or reports.ACCURACY_PATH,
                comparison or ">=",
                threshold,
            )
        ]
    with reports.report_parsing_context(spark):
        decisions_df = reports.gate(TRAINING_RUNS.read(spark, runs), rules)
        table = KeyedTable(
            spark, decisions, decisions_df.schema.toNullable().toDDL(), ["run_id"]
        )
        table.merge(decisions_df)
    return table.read()


def register_runs(
    spark: SparkSession,
    runs: str,
    registry_log: str,
    registry: str,
    approval_status: str = APPROVED,
) -> DataFrame:
    """Merge the logged versions into the registry, and register each newly evaluated run as the next version.

    Versions assigned by earlier calls are preserved, so no run is registered twice. If such a run or version later
    appears in the log, the log entry replaces the earlier one.
    """
    log_df = REGISTRY_LOG.read(spark, registry_log)
    table = registry_table(spark, registry)
    runs_df = load_run_accuracies(
        spark, runs, "model_group", "finished_at", "report_json", "artifacts"
    )

    latest_df = versions.get_latest_entries(log_df)
    unlogged_df = table.read().filter("is_new").join(latest_df, ENTRY_KEY, "left_anti")
    logged_runs = log_df.select("run_id").distinct()
    assigned_df = unlogged_df.join(logged_runs, "run_id", "left_anti").select(
        latest_df.columns
    )
    new_df = versions.build_new_entries(
        runs_df, log_df.select(latest_df.columns).union(assigned_df), approval_status
    )
    entries = latest_df.selectExpr("*", "false AS is_new").union(
        assigned_df.union(new_df).selectExpr("*", "true")
    )
    enriched_df = entries.join(
        runs_df.drop("model_group"), "run_id", "left"
    ).selectExpr(
        "*",
        f"{sql.text(REQUEST_TYPE)} AS request_type",
        f"{sql.text(RESPONSE_TYPE)} AS response_type",
    )
    if (
        table.exists()
        and not unlogged_df.join(logged_runs, "run_id", "left_semi").isEmpty()
    ):
        table.mirror(enriched_df)
    else:
        table.merge(enriched_df)
    return table.read()


def deploy_approved(
    spark: SparkSession,
    runs: str,
    registry_log: str,
    serving: str,
    threshold: float = GATE_THRESHOLD,
    pins: Mapping[str, int] | None = None,
) -> DataFrame:
    """Deploy each model group's latest approved version that passes the release gate.

    ``pins`` pins a group to a specific version, which must pass the same checks. Groups with no
    deployable version are removed from the serving table.
    """
    entries = versions.get_latest_entries(REGISTRY_LOG.read(spark, registry_log))
    candidates = versions.approved_with_accuracy(
        entries, load_run_accuracies(spark, runs)
    )
    table = serving_table(spark, serving)
    table.mirror(versions.newest_deployable(candidates, threshold, pins))
    return table.read()


def deploy_registered(
    spark: SparkSession,
    registry: str,
    serving: str,
    threshold: float = GATE_THRESHOLD,
    pins: Mapping[str, int] | None = None,
) -> DataFrame:
    """Like ``deploy_approved``, but read a registry table, which includes versions added by ``register_runs``."""
    entries = registry_table(spark, registry)
    table = serving_table(spark, serving)
    if not entries.exists():
        raise ValueError(f"There is no registry at {registry}")
    table.mirror(
        versions.newest_deployable(
            entries.read().filter(versions.IS_APPROVED), threshold, pins
        )
    )
    return table.read()


def record_deployments(
    spark: SparkSession,
    runs: str,
    registry_log: str,
    serving: str,
    threshold: float = GATE_THRESHOLD,
    model_group: str = MODEL_GROUP,
) -> DataFrame:
    """Record a model group's timestamped deployment history for use by the scoring stream.

    At any point in time, the group serves its highest version that is approved at that time and passes the release
    gate. Rerun this job when the log has new entries; late-arriving changes also correct the history.
    """
    group_filter = f"model_group = {sql.text(model_group)}"
    table = serving_history(spark, serving)
    changes = versions.served_versions(
        REGISTRY_LOG.read(spark, registry_log).filter(group_filter),
        load_run_accuracies(spark, runs),
        threshold,
    )
    table.mirror(
        checkpoint_to_shared_dir(changes).unionByName(
            table.read().filter(f"NOT ({group_filter})")
        )
    )
    return table.read()
