"""End-to-end pipeline from raw exports to predictions: preprocess, train, evaluate, register, gate and serve."""

import hashlib
import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from nudgeworks.domain import (
    APPROVED,
    GATE_THRESHOLD,
    INDICATORS,
    LABEL_COLUMNS,
    MODEL_GROUP,
    REQUEST_TYPE,
    RESPONSE_TYPE,
)
from nudgeworks.functions import codes
from nudgeworks.jobs import classifiers, evaluate, release, score
from nudgeworks.operators import csv_records, registry, reports
from nudgeworks.operators.splits import exact_split
from nudgeworks.session import cached, create_local_df
from nudgeworks.sources import storage
from nudgeworks.sources.checked import ValidatedRows
from nudgeworks.sources.classifier_store import pair_table_path
from nudgeworks.sources.csv_folders import write_indicator_csv
from nudgeworks.sources.csv_lines import LINE_KEY, CsvFiles
from nudgeworks.sources.tables import REGISTRY_LOG
from nudgeworks.training.svm import Setting

log = logging.getLogger(__name__)

_RUN_RESULT_SCHEMA = (
    "n_train bigint, n_test bigint, n_rejected bigint, n_correct bigint, accuracy double, "
    "model_version bigint, approval_status string, deployed boolean"
)


def run_end_to_end(
    spark: SparkSession,
    source: str,
    output: str,
    registry_log: str | None = None,
    run_id: int | None = None,
    approval_status: str = APPROVED,
    threshold: float = GATE_THRESHOLD,
    model_group: str = MODEL_GROUP,
    c: float = 1.0,
    kernel: str = "linear",
    probability: bool = True,
) -> DataFrame:
    """Preprocess, train, evaluate and register, then deploy if the model is approved and passes the accuracy gate.

    Run artifacts are written to ``output/runs/<run_id>``; the ``registry`` and ``serving`` tables in ``output`` are
    shared by all runs. Each run records its parameters and a signature of the source content, from which the default
    run ID is derived. Rerunning with the same inputs skips completed stages. Different inputs create a new run and
    model version, or raise an error if ``run_id`` refers to an existing run.
    """
    registry.validate_approval_status(approval_status)
    storage.require_disjoint_paths(spark, [source], [output])
    hyperparams = Setting(c, kernel=kernel)
    files = CsvFiles.at(spark, source)
    run_config = {
        "source": storage.to_absolute_uri(spark, source),
        "content": files.signature(),
        "registry_log": registry_log and storage.to_absolute_uri(spark, registry_log),
        "approval_status": approval_status,
        "threshold": float(threshold),
        "model_group": model_group,
        "c": float(c),
        "kernel": kernel,
        "probability": probability,
    }
    run = _PipelineRun(
        spark,
        output,
        (
            _hash_id(storage.to_absolute_uri(spark, output), run_config)
            if run_id is None
            else run_id
        ),
        model_group,
    )
    saved_config = run.once("recipe", lambda: run_config)
    if changed_keys := [
        key for key in run_config if saved_config[key] != run_config[key]
    ]:
        raise ValueError(
            f"Run {run.run_id} in {output} was started with another {' and '.join(changed_keys)}; give a new run_id"
        )

    row_counts = run.once("preprocess", lambda: run.preprocess(files, source))
    run.once("train", lambda: run.train(hyperparams, probability))
    metrics = run.once("evaluate", run.evaluate)
    version, status = run.once(
        "register", lambda: run.register(registry_log, approval_status, metrics[-1])
    )
    deployed = run.once(
        "deploy", lambda: status == APPROVED and run.deploy(version, threshold)
    )
    return create_local_df(
        spark, _RUN_RESULT_SCHEMA, [(*row_counts, *metrics, version, status, deployed)]
    )


def release_and_serve(
    spark: SparkSession,
    source: str,
    requests: str,
    output: str,
    base_model: str | None = None,
    base_version: int | None = None,
    registry_log: str | None = None,
    approval_status: str = APPROVED,
    threshold: float = GATE_THRESHOLD,
    c: float = 1.0,
    kernel: str = "linear",
    probability: bool = True,
) -> DataFrame:
    """Train on raw exports with ``run_end_to_end``, then score requests with ``answer_as_deployed``.

    Returns the responses with the ``accuracy`` of the newly trained version, whether or not it was deployed.
    """
    storage.require_exists(spark, requests)
    options = {
        "approval_status": approval_status,
        "threshold": threshold,
        "c": c,
        "kernel": kernel,
    }
    run_result = run_end_to_end(
        spark, source, output, registry_log, probability=probability, **options
    ).first()
    responses_df = answer_as_deployed(spark, requests, output, base_model, base_version)
    return responses_df.withColumn("accuracy", lit(run_result.accuracy).cast("double"))


def answer_as_deployed(
    spark: SparkSession,
    requests: str,
    output: str,
    base_model: str | None = None,
    base_version: int | None = None,
    model_group: str = MODEL_GROUP,
) -> DataFrame:
    """Score a table of requests with the deployed model listed in the serving table in ``output``.

    Falls back to ``base_version`` of ``base_model`` if no version is deployed. JSON responses are written to a
    directory under ``output/responses`` keyed by the requests and the model, so reruns are idempotent.
    """
    serving_df = (
        release.serving_table(spark, f"{output}/serving")
        .read()
        .filter(col("model_group") == model_group)
    )
    entry = (
        release.registry_table(spark, f"{output}/registry")
        .read()
        .join(serving_df, registry.ENTRY_KEY, "left_semi")
        .first()
    )
    if entry:
        model_path = entry.artifacts[0].file_path
        stored_version = None
        version = entry.model_version
    elif base_model:
        model_path = base_model
        stored_version = base_version
        version = base_version
    else:
        raise ValueError(
            f"No version of {model_group} is deployed in {output}, and there is no base model"
        )

    responses_dir = f"{output}/responses/{_hash_id(storage.table_fingerprint(spark, requests), model_path, version)}"
    if not storage.exists(spark, f"{responses_dir}.done"):
        score.write_responses(
            spark, requests, model_path, responses_dir, stored_version
        )
        storage.write_bytes(spark, f"{responses_dir}.done")
    return score.read_responses(spark, responses_dir).withColumn(
        "model_version", lit(version).cast("bigint")
    )


def _hash_id(*parts: object) -> int:
    return int.from_bytes(hashlib.sha256(json.dumps(parts).encode()).digest()[:7])


@dataclass(frozen=True)
class _PipelineRun:
    """A single pipeline run. Each stage reads the previous stage's output and is safe to retry if interrupted."""

    spark: SparkSession
    output: str
    run_id: int
    model_group: str

    def at(self, name: str) -> str:
        return f"{self.output}/runs/{self.run_id}/{name}"

    def once(self, stage: str, stage_fn: Callable[[], Any]) -> Any:
        """Run ``stage_fn`` unless the stage has already completed, and return the stage's persisted result."""
        result_path = self.at(f"stages/{stage}.json")
        marker_path = self.at(f"stages/{stage}.done")
        if storage.exists(self.spark, marker_path):
            log.info("Stage %s of run %d has already finished", stage, self.run_id)
        else:
            storage.write_json(self.spark, result_path, stage_fn())
            storage.write_bytes(self.spark, marker_path)
        return storage.read_json(self.spark, result_path)

    def preprocess(self, files: CsvFiles, source: str) -> tuple[int, int, int]:
        with cached(csv_records.parse_examples_by_name(files.lines())) as parsed_df:
            n_lines = parsed_df.count()
            examples = ValidatedRows(parsed_df, LINE_KEY)
            examples.quarantine(self.at("quarantine"))
            split = exact_split(examples.usable, LINE_KEY)
            if not split.n_train:
                raise ValueError(f"There are no usable CSV lines in {source}")
            indicators = [
                f"features[{index}] AS {name}" for index, name in enumerate(INDICATORS)
            ]
            labels = [
                f"{codes.label_bit('code', index)} AS {name}"
                for index, name in enumerate(LABEL_COLUMNS)
            ]
            for channel, split_df in (("train", split.train), ("test", split.test)):
                write_indicator_csv(
                    split_df.selectExpr(*indicators, *labels), self.at(channel), ids=()
                )
        return split.n_train, split.n_test, n_lines - split.n_train - split.n_test

    def train(self, hyperparams: Setting, probability: bool) -> None:
        classifiers.train_classifier(
            self.spark,
            self.at("train"),
            self.at("model"),
            hyperparams.c,
            hyperparams.kernel,
            probability,
        )

    def evaluate(self) -> tuple[int, float | None]:
        metrics = evaluate.evaluate_classifier(
            self.spark, self.at("model"), self.at("test"), self.at("evaluation")
        ).first()
        return metrics.n_correct, metrics.accuracy

    def report_json(self) -> str:
        return storage.read_bytes(
            self.spark, self.at(f"evaluation/{evaluate.REPORT_FILE}")
        ).decode()

    def register(
        self, registry_log: str | None, status: str, accuracy: float | None
    ) -> tuple[int, str]:
        table = release.registry_table(self.spark, f"{self.output}/registry")
        is_current_run = f"is_new AND run_id = {self.run_id}"
        versions_df = table.read().selectExpr(
            *registry.ENTRY_KEY, f"{is_current_run} AS is_own"
        )
        if registry_log:
            registry_log_df = REGISTRY_LOG.read(self.spark, registry_log)
            versions_df = versions_df.union(
                registry_log_df.selectExpr(*registry.ENTRY_KEY, "false AS is_own")
            )
        version_expr = (
            "coalesce(max(IF(is_own, model_version, NULL)), max(model_version) + 1, 1)"
        )
        version = (
            versions_df.filter(col("model_group") == self.model_group)
            .selectExpr(version_expr)
            .first()[0]
        )

        artifacts = [{"file_path": pair_table_path(self.at("model")), "members": None}]
        entry = (self.model_group, version, self.run_id, status, accuracy, True)
        table.upsert_row(
            (*entry, self.report_json(), artifacts, REQUEST_TYPE, RESPONSE_TYPE)
        )
        return version, status

    def deploy(self, version: int, threshold: float) -> bool:
        run_row = (self.run_id, self.model_group, self.report_json())
        runs_df = create_local_df(
            self.spark,
            "run_id bigint, model_group string, report_json string",
            [run_row],
        )
        # The evaluate stage serialized this report from a dict, so keys are unique and no session config is needed.
        decision = reports.gate(
            runs_df, reports.release_rules(threshold), unique_keys=True
        ).first()
        if decision.passed:
            serving_row = (self.model_group, version, self.run_id, decision.accuracy)
            release.serving_table(self.spark, f"{self.output}/serving").upsert_row(
                serving_row
            )
        return decision.passed
