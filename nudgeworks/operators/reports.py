"""Parse evaluation reports and apply the release gate to their metrics.

Reports have the form ``{family: {metric: {"value": v, "standard_deviation": d}}}``. They are parsed as
variants, which distinguish the string "0.9" from the number 0.9.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nudgeworks.domain import GATE_THRESHOLD
from nudgeworks.functions import sql
from nudgeworks.session import ALLOW_DUPLICATE_KEYS_CONF, setting

METRIC_FAMILY = "regression_metrics"
ACCURACY_PATH = f"{METRIC_FAMILY}.accuracy.value"
MSE_PATH = f"{METRIC_FAMILY}.mse.value"
COMPARISON_OPERATORS = (">=", ">", "<=", "<", "=")


def build_metric_report(metric: str, value: float | None) -> dict:
    """Build a report for a single metric with an unknown standard deviation."""
    return {METRIC_FAMILY: {metric: {"value": value, "standard_deviation": "NaN"}}}


def report_parsing_context(spark: SparkSession) -> AbstractContextManager:
    """Temporarily allow duplicate JSON keys for report parsing. Results must be computed inside the ``with`` block."""
    return setting(spark, ALLOW_DUPLICATE_KEYS_CONF, "true")


def with_parsed_report(runs: DataFrame, unique_keys: bool = False) -> DataFrame:
    """Parse ``report_json`` into ``report``, which is null unless the entire text is a single JSON object.

    Duplicate keys resolve to the last value. This requires ``report_parsing_context`` or a session from
    ``start_session``. If the reports are known to have no duplicate keys, set ``unique_keys`` to use any session.
    """
    if (
        not unique_keys
        and runs.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS_CONF).lower() != "true"
    ):
        raise ValueError(
            f"Reading reports needs {ALLOW_DUPLICATE_KEYS_CONF}=true in the session"
        )
    # The parser stops after the first value. Wrap the text in an array with its hash to detect trailing content.
    wrapped_json = (
        "try_parse_json(concat('[', report_json, ',', xxhash64(report_json), ']'))"
    )
    is_fully_parsed = (
        "try_variant_get(listed, '$[1]', 'bigint') = xxhash64(report_json)"
    )
    report = rf"IF({is_fully_parsed} AND report_json RLIKE r'\A\s*\{{', variant_get(listed, '$[0]'), NULL)"
    return runs.selectExpr("*", f"{wrapped_json} AS listed").selectExpr(
        *runs.columns, sql.pushdown_barrier(report=report)
    )


def json_number_sql(path: str, report: str = "report") -> str:
    """Build SQL for the JSON number at a dotted path, or null. Write keys with dots as ``family['a.b'].value``."""
    json_path = sql.text(("$" if path.startswith("[") else "$.") + path)
    is_number = f"schema_of_variant(variant_get({report}, {json_path})) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    return f"IF({is_number}, try_variant_get({report}, {json_path}, 'double'), NULL)"


def extract_run_accuracies(runs: DataFrame, *keep_columns: str) -> DataFrame:
    """Return ``accuracy`` and ``keep_columns`` per run, parsing before deduplication to avoid shuffling reports."""
    accuracies = with_parsed_report(runs).selectExpr(
        "run_id", *keep_columns, f"{json_number_sql(ACCURACY_PATH)} AS accuracy"
    )
    return accuracies.dropDuplicates(["run_id"])


def flatten_metrics(runs: DataFrame) -> DataFrame:
    """Flatten reports to one row per run, family and metric whose ``value`` is a JSON number."""
    explode_template = (
        "explode(try_variant_get({}, '$', 'map<string, variant>')) AS ({}, {})"
    )
    values_expr = sql.pushdown_barrier(
        metric_value=json_number_sql("value", "entry"),
        standard_deviation=json_number_sql("standard_deviation", "entry"),
    )
    return (
        with_parsed_report(runs.select("run_id", "report_json").distinct())
        .selectExpr("run_id", explode_template.format("report", "family", "metrics"))
        .selectExpr(
            "run_id", "family", explode_template.format("metrics", "metric", "entry")
        )
        .selectExpr("run_id", "family", "metric", values_expr)
        .filter("metric_value IS NOT NULL")
    )


def find_malformed_reports(runs: DataFrame) -> DataFrame:
    """Return runs whose report is present but is not a valid JSON object."""
    parsed = with_parsed_report(
        runs.select("run_id", "report_json").filter("report_json IS NOT NULL")
    )
    return (
        parsed.filter("report IS NULL")
        .selectExpr("run_id", "report_json", "'invalid_json' AS problem")
        .distinct()
    )


@dataclass(frozen=True)
class ReleaseRule:
    """A pass/fail comparison of the metric at ``path`` with ``threshold``. ``name`` is the metric's output column."""

    name: str
    path: str
    comparison: str
    threshold: float

    def __post_init__(self) -> None:
        if self.comparison not in COMPARISON_OPERATORS:
            raise ValueError(
                f"Unknown comparison {self.comparison!r}; expected one of {' '.join(COMPARISON_OPERATORS)}"
            )


def release_rules(threshold: float = GATE_THRESHOLD) -> tuple[ReleaseRule, ReleaseRule]:
    """Return rules requiring accuracy >= ``threshold``, or MSE <= ``threshold`` if accuracy is not reported."""
    return ReleaseRule("accuracy", ACCURACY_PATH, ">=", threshold), ReleaseRule(
        "mse", MSE_PATH, "<=", threshold
    )


def gate(
    runs: DataFrame, rules: Sequence[ReleaseRule], unique_keys: bool = False
) -> DataFrame:
    """Evaluate each run against the first rule whose metric it reports. Runs with no matching metric fail.

    See ``with_parsed_report`` for ``unique_keys``.
    """
    metric_exprs = (f"{json_number_sql(rule.path)} AS {rule.name}" for rule in rules)
    conditions = (
        f"{rule.name} {rule.comparison} {sql.double(rule.threshold)}" for rule in rules
    )
    run_metrics = with_parsed_report(runs, unique_keys).selectExpr(
        "run_id", "model_group", *metric_exprs
    )
    return run_metrics.dropDuplicates(["run_id", "model_group"]).selectExpr(
        "*",
        f"coalesce({', '.join(conditions)}, false) AS passed",
        "IF(passed, array('register', 'deploy'), array('register')) AS actions",
    )
