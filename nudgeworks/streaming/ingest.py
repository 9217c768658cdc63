"""Streaming jobs that ingest export files and retrain the model on them."""

import logging

from pyspark.sql import DataFrame, SparkSession

from nudgeworks.domain import INDICATORS
from nudgeworks.operators.csv_records import parse_examples_by_name
from nudgeworks.session import cached, create_local_df
from nudgeworks.sources import storage
from nudgeworks.sources.checked import ValidatedRows
from nudgeworks.sources.classifier_store import load_classifier, save_classifier
from nudgeworks.sources.csv_lines import LINE_KEY, CsvFiles
from nudgeworks.sources.tables import EXPORT_FILES
from nudgeworks.streaming.running import batch_partition_path, run_stream
from nudgeworks.training.svm import Setting, fit_classifier
from nudgeworks.training.training_set import TrainingSet

log = logging.getLogger(__name__)

_EXAMPLES_SCHEMA = "file_path string, row_no bigint, features array<double>, code int"


def ingest_exports(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> DataFrame:
    """Append the usable lines of arriving exports to ``output/examples``, the others to ``output/quarantine``."""
    writer = EXPORT_FILES.stream(spark, source).writeStream
    run_stream(
        spark,
        writer.foreachBatch(
            lambda files_df, batch_id: _ingest_batch(files_df, batch_id, output)
        ),
        checkpoint,
        every,
    )
    return read_ingested_examples(spark, output)


def retrain_on_arrival(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    c: float = 1.0,
    every: str | None = None,
) -> str | None:
    """Ingest new export files and retrain the linear recommender on all ingested data after each micro-batch.

    Retraining warm-starts from the previous model, which saves most passes, and uses the same convergence criterion
    as a cold start. Each model is saved as the next version in ``output/models``. No version is created for a
    micro-batch without valid lines, or until there are two distinct codes. Returns the latest model's path, if any.
    """

    def ingest_and_retrain(files_df: DataFrame, batch_id: int) -> None:
        _ingest_batch(files_df, batch_id, output)
        version, last_batch_id = _get_latest_version(spark, output)
        if (
            last_batch_id >= batch_id
            or _read_examples(
                spark, batch_partition_path(f"{output}/examples", batch_id)
            ).isEmpty()
        ):
            return
        training_set = TrainingSet.of(
            read_ingested_examples(spark, output), LINE_KEY, len(INDICATORS)
        )
        if len(training_set.pairs):
            model_path = f"{output}/models/{version + 1}"
            previous_model = (
                load_classifier(spark, f"{output}/models/{version}")
                if version
                else None
            )
            save_classifier(
                spark,
                fit_classifier(training_set, Setting(c), start=previous_model),
                model_path,
                version + 1,
            )
            storage.write_bytes(spark, f"{model_path}/{batch_id}.batch")
            log.info(
                "Saved version %d, trained on %d rows",
                version + 1,
                training_set.class_counts().sum(),
            )

    # Every micro-batch retrains on all rows, so process any backlog in a single batch.
    files_stream = EXPORT_FILES.stream(spark, source, in_portions=False)
    run_stream(
        spark,
        files_stream.writeStream.foreachBatch(ingest_and_retrain),
        checkpoint,
        every,
    )
    version, _ = _get_latest_version(spark, output)
    return f"{output}/models/{version}" if version else None


def read_ingested_examples(spark: SparkSession, output: str) -> DataFrame:
    """Read the training table written to ``output`` by ``ingest_exports`` or ``retrain_on_arrival``."""
    if not storage.exists(spark, f"{output}/examples"):
        return create_local_df(spark, _EXAMPLES_SCHEMA, [])
    return _read_examples(spark, f"{output}/examples").drop("batch_id")


def _read_examples(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_EXAMPLES_SCHEMA).parquet(path)


def _ingest_batch(files_df: DataFrame, batch_id: int, output: str) -> None:
    with cached(
        parse_examples_by_name(CsvFiles.of_texts(files_df).lines())
    ) as parsed_df:
        examples = ValidatedRows(parsed_df, LINE_KEY)
        valid_df = examples.usable.select(*LINE_KEY, "features", "code")
        storage.write_table(
            valid_df, batch_partition_path(f"{output}/examples", batch_id)
        )
        examples.quarantine(batch_partition_path(f"{output}/quarantine", batch_id))


def _get_latest_version(spark: SparkSession, output: str) -> tuple[int, int]:
    """Return the latest committed version and the last batch ID it was trained on, parsed from its marker path."""
    markers = storage.glob_paths(spark, f"{output}/models", "*/*.batch")
    return max(
        (
            tuple(map(int, marker.removesuffix(".batch").split("/")))
            for marker in markers
        ),
        default=(0, -1),
    )
