"""Jobs that prepare training data from raw exports and logs."""

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from nudgeworks.domain import (
    EXPORT_COLUMNS,
    INDICATORS,
    INTERVENTIONS,
    SEED,
    SEQUENCE_STEPS,
    TRAIN_FRACTION,
)
from nudgeworks.functions import csv_text, sql
from nudgeworks.functions.draws import draw
from nudgeworks.jobs.inputs import require_files
from nudgeworks.models.kernels import Kernel, Landmarks
from nudgeworks.operators import csv_records, feature_maps, profiling, sequences
from nudgeworks.operators.examples import select_finite_features
from nudgeworks.operators.splits import exact_split
from nudgeworks.session import materialize_scratch_table, repartition_small_scan
from nudgeworks.sources import storage
from nudgeworks.sources.checked import ValidatedRows
from nudgeworks.sources.csv_folders import (
    read_indicator_csv,
    write_csv_folder,
    write_indicator_csv,
)
from nudgeworks.sources.csv_lines import LINE_KEY, CsvFiles, read_lines
from nudgeworks.sources.tables import ACTIVITY_STEPS, INDICATOR_ROWS

log = logging.getLogger(__name__)


def preprocess(
    spark: SparkSession,
    source: str,
    train: str,
    test: str,
    quarantine: str | None = None,
    fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Union all CSV exports by column name, apply an exact train/test split, and write each split as CSV.

    The train and test directories contain only the indicator and label columns, as training and evaluation expect.
    Each has a sibling ``-union`` directory containing the same rows with all columns. Malformed lines are written to
    ``quarantine``, which defaults to a sibling of the train directory. The input is parsed once, and a rerun
    overwrites all outputs. Returns the indicators, labels and split for each line.
    """
    quarantine = quarantine or f"{train.rstrip('/')}-quarantine"
    union_paths = [f"{split_path.rstrip('/')}-union" for split_path in (train, test)]
    storage.require_disjoint_paths(
        spark, [source], [train, test, *union_paths, quarantine]
    )
    files = CsvFiles.at(spark, source)
    source_columns = csv_records.union_columns(files.headers)
    if not source_columns:
        require_files(files, source)
    all_columns = list(dict.fromkeys([*EXPORT_COLUMNS, *source_columns]))
    records = materialize_scratch_table(
        csv_records.parse_records(files.lines(all_columns)), "records"
    )

    ValidatedRows(records.drop("row"), LINE_KEY).quarantine(quarantine)
    split = exact_split(
        ValidatedRows(records, LINE_KEY).usable, LINE_KEY, fraction, seed
    )
    log.info(
        "The union of %s has %d rows and %d columns",
        source,
        split.n_train + split.n_test,
        len(source_columns),
    )
    for split_df, split_path, union_path in zip(
        (split.train, split.test), (train, test), union_paths
    ):
        write_csv_folder(
            csv_records.align_columns(split_df, all_columns, EXPORT_COLUMNS), split_path
        )
        write_csv_folder(
            csv_records.align_columns(
                split_df, all_columns, source_columns or all_columns
            ),
            union_path,
        )

    indicators_expr = csv_text.parse_doubles(f"slice(row, 1, {len(INDICATORS)})")
    return split.rows.selectExpr(
        *LINE_KEY,
        f"transform({indicators_expr}, number -> IF({sql.is_finite('number')}, number, NULL)) AS indicators",
        f"slice(row, {len(INDICATORS) + 1}, {len(INTERVENTIONS)}) AS labels",
        "split",
    )


def check_folder(spark: SparkSession, source: str, folder: str = "") -> DataFrame:
    """Validate that ``folder`` under ``source`` has readable CSV rows, or raise an error naming the folder."""
    lines = read_lines(spark, source)
    folder_lines = lines.filter(
        lines.file_path.startswith(f"{folder}/" if folder else "")
    )
    summary_df = profiling.summarize_folders(
        profiling.build_file_manifest(folder_lines)
    )
    matches = summary_df.filter(summary_df.folder == folder).take(1)
    if not matches or matches[0].status != "ok":
        raise ValueError(
            f"Folder {folder!r} of {source} has no CSV rows: {matches[0].status if matches else 'absent'}"
        )
    return spark.createDataFrame(matches, summary_df.schema)


def load_leading_indicators(
    spark: SparkSession,
    source: str,
    quarantine: str,
    n_features: int = len(INDICATORS),
    csv_only: bool = False,
) -> DataFrame:
    """Load files by column position: the first ``n_features`` are indicators, the rest are packed into a label code."""
    parsed_df = csv_records.parse_examples_by_feature_count(
        read_lines(spark, source, csv_only), n_features
    )
    examples = ValidatedRows(materialize_scratch_table(parsed_df, "examples"), LINE_KEY)
    examples.quarantine(quarantine)
    return examples.usable.drop("line")


def load_trailing_labels(
    spark: SparkSession,
    source: str,
    quarantine: str,
    n_labels: int = len(INTERVENTIONS),
) -> DataFrame:
    """Load CSVs by column position: the last ``n_labels`` are packed into a label code, the rest are indicators."""
    parsed_df = csv_records.parse_examples_by_label_count(
        read_lines(spark, source), n_labels
    )
    examples = ValidatedRows(materialize_scratch_table(parsed_df, "examples"), LINE_KEY)
    examples.quarantine(quarantine)
    return examples.usable.drop("line", "n_labels")


def export_csv(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Export an indicator table to a CSV directory at full precision, and return the reloaded output."""
    storage.require_disjoint_paths(spark, [source], [output])
    write_indicator_csv(
        repartition_small_scan(INDICATOR_ROWS.read(spark, source), "row_id"), output
    )
    return read_indicator_csv(spark, output)


def build_sequences(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str | None = None,
    length: int = SEQUENCE_STEPS,
) -> DataFrame:
    """Split an activity step log into LSTM input sequences and write them as a table."""
    quarantine = quarantine or f"{output.rstrip('/')}-quarantine"
    storage.require_disjoint_paths(spark, [source], [output, quarantine])
    steps = ACTIVITY_STEPS.read(spark, source)
    ValidatedRows(
        steps.selectExpr("*", f"{sequences.STEP_ERROR_EXPR} AS problem"), ("step_id",)
    ).quarantine(quarantine)
    return storage.write_and_reload(
        sequences.split_into_sequences(steps, length), output
    )


def map_radial_features(
    spark: SparkSession,
    source: str,
    mapping: str,
    gamma: float = 1 / len(INDICATORS),
    n_landmarks: int = 64,
    seed: int = SEED,
) -> DataFrame:
    """Map indicator rows to features whose dot products approximate the RBF kernel.

    The first run samples landmarks from its input and saves them in the ``mapping`` directory. Later runs reuse
    the saved mapping, so features are consistent across runs.
    """
    features_df = select_finite_features(INDICATOR_ROWS.read(spark, source), "row_id")
    landmarks_path = f"{mapping}/landmarks.json"
    if not storage.exists(spark, landmarks_path):
        candidates = features_df.selectExpr(
            "features", "0 AS code", f"{draw(['row_id'], seed, 'landmarks')} AS draw"
        )
        (vectors,) = feature_maps.draw_landmarks(
            candidates, [features_df.count()], n_landmarks, len(INDICATORS)
        )
        projection = Landmarks.spanning(Kernel("rbf", gamma), vectors).projection
        payload = {
            "gamma": gamma,
            "vectors": vectors.tolist(),
            "projection": projection.tolist(),
        }
        storage.write_json(spark, landmarks_path, payload)
    params = storage.read_json(spark, landmarks_path)
    landmarks = Landmarks(
        Kernel("rbf", params["gamma"]),
        np.array(params["vectors"]),
        np.array(params["projection"]),
    )
    return repartition_small_scan(features_df, "row_id").select(
        "row_id", feature_maps.radial_features(landmarks).alias("features")
    )
