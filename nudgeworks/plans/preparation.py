"""Queries that prepare training inputs: class codes, splits, folds, batches, the hyperparameter grid and features."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from nudgeworks.domain import INDICATORS
from nudgeworks.jobs import prepare
from nudgeworks.operators import examples, feature_maps, sequences, splits
from nudgeworks.session import new_scratch_location, create_local_df
from nudgeworks.sources.tables import ACTIVITY_STEPS, INDICATOR_ROWS, SEQUENCE_SAMPLES
from nudgeworks.training.grid_search import GRID, same_as
from nudgeworks.training.svm import SETTING_COLUMNS
from nudgeworks.training.training_set import TrainingSet


def encode_intervention_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each row's four labels as a class code, or report why they are invalid."""
    return examples.encode_labels(INDICATOR_ROWS.load(spark, data_dir))


def decode_class_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every class code into its interventions and include its row count."""
    decoded = examples.decode_codes(
        examples.code_counts(INDICATOR_ROWS.load(spark, data_dir))
    )
    return decoded.select("code", "bits", "short_bits", "label_json", "n_rows")


def sample_exact_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducibly sample exactly 80% of the rows for training."""
    return splits.exact_split(
        INDICATOR_ROWS.load(spark, data_dir).select("row_id"), ["row_id"]
    ).rows


def stable_hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign about 80% of the rows to training by hashing the row id, so any system can reproduce the split."""
    return splits.hash_split(
        INDICATOR_ROWS.load(spark, data_dir).select("row_id"), "row_id"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid row to a cross-validation fold, stratified by class code."""
    valid_df = examples.select_valid_examples(
        INDICATOR_ROWS.load(spark, data_dir), "row_id"
    )
    return splits.with_folds(valid_df.select("row_id", "code"), ["row_id"])


def epoch_shuffle_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build batches for ten epochs, reshuffling train samples each epoch and keeping test samples in order."""
    return splits.epoch_batches(SEQUENCE_SAMPLES.load(spark, data_dir))


def resolve_param_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hyperparameter grid with gamma resolved from the valid rows and equivalent settings identified."""
    valid_df = examples.select_valid_examples(
        INDICATOR_ROWS.load(spark, data_dir), "row_id"
    )
    training_set = TrainingSet.of(valid_df, ["row_id"], len(INDICATORS))
    grid_rows = (
        (
            grid_no,
            *astuple(setting),
            None if setting.kernel == "linear" else training_set.gamma(setting.gamma),
            canonical_no,
        )
        for grid_no, (setting, canonical_no) in enumerate(zip(GRID, same_as(GRID)))
    )
    return create_local_df(
        spark,
        f"grid_no int, {SETTING_COLUMNS}, gamma_value double, same_as int",
        grid_rows,
    )


def poly_feature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 66 features whose dot products equal the quadratic kernel."""
    features = feature_maps.polynomial_features(
        INDICATORS, degree=2, gamma=1 / len(INDICATORS)
    )
    finite_df = INDICATOR_ROWS.load(spark, data_dir).filter(
        examples.HAS_FINITE_FEATURES
    )
    return finite_df.select("row_id", features.alias("features"))


def rbf_feature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features whose dot products approximate the RBF kernel."""
    return prepare.map_radial_features(
        spark,
        INDICATOR_ROWS.within(data_dir),
        new_scratch_location(spark, "radial-map"),
    )


def sequence_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sequence channel's sample count, tensor shape and number of classes."""
    return sequences.build_shape_report(SEQUENCE_SAMPLES.load(spark, data_dir))


def sequence_summary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each sequence by its last, mean, min and max values and its first-to-last change."""
    return sequences.summarize_sequences(
        SEQUENCE_SAMPLES.load(spark, data_dir), "sample_id"
    )


def build_sequence_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each learner's step log into time-ordered sequences of up to twelve steps."""
    return prepare.build_sequences(
        spark, ACTIVITY_STEPS.within(data_dir), new_scratch_location(spark, "sequences")
    )
