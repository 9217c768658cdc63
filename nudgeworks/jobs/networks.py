"""Training jobs for the housing network and the sequence classifiers.

A model directory stores the network in ``layers.parquet`` and its learning curve in ``curve.parquet``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from nudgeworks.domain import (
    HOUSING_COLUMNS,
    HOUSING_FEATURES,
    HOUSING_TARGET,
    SEED,
    SEQUENCE_BATCH_SIZE,
    SEQUENCE_CLASSES,
    STEP_WIDTH,
)
from nudgeworks.functions import sql
from nudgeworks.functions.draws import draw
from nudgeworks.jobs.inputs import read_housing, read_samples
from nudgeworks.models.network import Network
from nudgeworks.models.regression import ScalingStats
from nudgeworks.operators import scoring, sequences
from nudgeworks.session import create_local_df, repartition_small_scan
from nudgeworks.sources import network_store, storage
from nudgeworks.sources.checked import ValidatedRows
from nudgeworks.sources.tables import HOUSING_BLOCKS, SEQUENCE_SAMPLES
from nudgeworks.training import lstm, regression
from nudgeworks.training.softmax import fit_softmax

log = logging.getLogger(__name__)


def train_housing(
    spark: SparkSession,
    train: str,
    test: str,
    model: str,
    epochs: int = 100,
    batch_size: int = 64,
    learning_rate: float = 0.1,
    epochs_per_merge: int = 10,
    share_rows: int = regression.SHARE_ROWS,
) -> DataFrame:
    """Train the housing network with mini-batches, save it as the next version, and return its test predictions.

    ``train`` and ``test`` are CSV files, CSV directories or housing tables. Tables are filtered to the matching
    channel. Shards of about ``share_rows`` rows are trained in parallel, so the model depends on the shard size but
    not on the cluster size.
    """
    version_dir = _next_version_folder(spark, model)
    train_rows = read_housing(spark, train, "train")
    test_rows = read_housing(spark, test, "test")
    train_rows.quarantine(f"{version_dir}/quarantine/train")
    test_rows.quarantine(f"{version_dir}/quarantine/test")
    data = regression.RegressionRows.of(
        _with_split_and_sample_key(train_rows, True).union(
            _with_split_and_sample_key(test_rows, False)
        ),
        train,
    )
    shapes = {
        "train_shape": [data.n_train, len(HOUSING_FEATURES)],
        "test_shape": [data.n_test, len(HOUSING_FEATURES)],
    }
    log.info("Training the housing network on %s", shapes)

    network, standardized_curve = regression.fit_in_batches(
        data, epochs, batch_size, learning_rate, epochs_per_merge, share_rows
    )
    target_variance = float(data.scaling.deviations[-1] ** 2)
    curve = [
        (epoch, *(mse and mse * target_variance for mse in errors))
        for epoch, *errors in standardized_curve
    ]
    test_mse = curve[-1][-1] if curve else None
    log.info("The test mean squared error is %s", test_mse)
    storage.write_json(
        spark, f"{version_dir}/summary.json", shapes | {"test_mse": test_mse}
    )
    _save_learning_curve(
        spark,
        regression.CURVE,
        curve,
        version_dir,
        n_train=data.n_train,
        n_test=data.n_test,
    )
    serving_network = _save_housing_model(spark, network, data.scaling, version_dir)
    predictions = scoring.with_house_values(test_rows.usable, serving_network)
    return predictions.selectExpr(
        *test_rows.key, f"{HOUSING_TARGET} AS actual", "predicted"
    )


def descend_housing(
    spark: SparkSession,
    source: str,
    start: str,
    model: str,
    start_name: str = "housing_init",
    epochs: int = 100,
    learning_rate: float = 0.1,
    save_every: int = 10,
) -> DataFrame:
    """Train the housing network from saved weights, one full-batch step per epoch, and return its learning curve.

    The result is independent of row order. An interrupted run resumes from its last checkpoint.
    """
    initial_network = network_store.load_housing_network(spark, start, start_name)
    data = regression.RegressionRows.of(_read_housing_channels(spark, source), source)
    network, curve = regression.fit_whole_table(
        data, initial_network, epochs, learning_rate, f"{model}/progress", save_every
    )
    _save_housing_model(spark, network, data.scaling, model)
    return _save_learning_curve(spark, regression.CURVE, curve, model)


def fit_housing_baseline(spark: SparkSession, source: str) -> DataFrame:
    """Fit a least-squares linear model as a baseline for the housing network."""
    return regression.fit_least_squares(_read_housing_channels(spark, source), source)


def train_lstm(
    spark: SparkSession,
    train: str,
    test: str,
    model: str,
    epochs: int = 10,
    batch_size: int = SEQUENCE_BATCH_SIZE,
    learning_rate: float = 0.001,
    hidden_size: int = 64,
    n_layers: int = 2,
    step_width: int = STEP_WIDTH,
    max_classes: int = SEQUENCE_CLASSES,
    share_rows: int = lstm.ROWS_PER_SHARD,
) -> DataFrame:
    """Train and save the LSTM sequence classifier, and return its test predictions.

    A sample is valid if each step has ``step_width`` values and its class label is less than ``max_classes``. The
    network outputs one logit per class present in the valid training samples. Shards of about ``share_rows`` samples
    are trained in parallel, so the model depends on the shard size but not on the cluster size.
    """
    train_samples = read_samples(spark, train, "train", step_width, max_classes)
    test_samples = read_samples(spark, test, "test", step_width, max_classes)
    train_samples.quarantine(f"{model}/quarantine/train")
    test_samples.quarantine(f"{model}/quarantine/test")

    config = lstm.TrainingConfig(
        epochs, batch_size, learning_rate, hidden_size, n_layers, share_rows
    )
    classifier, curve, (n_train, n_test) = lstm.fit_mini_batch(
        train_samples, test_samples, config, train
    )
    _save_learning_curve(
        spark, lstm.LEARNING_CURVE_SCHEMA, curve, model, n_train=n_train, n_test=n_test
    )
    network_store.save_networks(
        spark, {network_store.SEQUENCE: classifier.network}, model, classifier.classes
    )
    predictions = scoring.with_sequence_classes(
        repartition_small_scan(test_samples.usable, *test_samples.key), classifier
    )
    return predictions.selectExpr(
        *test_samples.key, "int(y) AS actual", "logits", "predicted"
    )


def finetune_lstm(
    spark: SparkSession,
    source: str,
    start: str,
    model: str,
    epochs: int = 10,
    learning_rate: float = 0.001,
) -> DataFrame:
    """Fine-tune a saved LSTM with one full-batch Adam step per epoch, and return its learning curve.

    The result is independent of sample order. An interrupted run resumes from its last completed epoch.
    """
    initial_classifier = network_store.load_sequence_classifier(spark, start)
    samples = _read_sample_channels(spark, source)
    classifier, curve = lstm.fit_full_batch(
        samples, initial_classifier, epochs, learning_rate, f"{model}/progress", source
    )
    network_store.save_networks(
        spark, {network_store.SEQUENCE: classifier.network}, model, classifier.classes
    )
    return _save_learning_curve(spark, lstm.LEARNING_CURVE_SCHEMA, curve, model)


def train_softmax(spark: SparkSession, source: str, model: str) -> DataFrame:
    """Fit and save a logistic regression on sequence summaries, and return the class probabilities per sample."""
    valid_df = repartition_small_scan(_read_sample_channels(spark, source), "sample_id")
    samples = sequences.build_summary_vectors(valid_df, "sample_id", "channel", "y")
    network = fit_softmax(
        samples.filter("channel = 'train'"),
        sequences.SUMMARY_WIDTH,
        SEQUENCE_CLASSES,
        source,
    )
    network_store.save_networks(spark, {network_store.SOFTMAX: network}, model)
    predictions = scoring.with_softmax_classes(samples, network)
    return predictions.selectExpr(
        "sample_id", "channel", "int(y) AS actual", "probabilities", "predicted"
    )


def read_learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Read the learning curve saved with a trained model."""
    return spark.read.parquet(f"{folder}/curve.parquet")


def _with_split_and_sample_key(blocks: ValidatedRows, is_train: bool) -> DataFrame:
    sample_key_expr = draw(blocks.key, SEED, "training")
    return blocks.usable.selectExpr(
        f"{is_train} AS is_train", f"{sample_key_expr} AS draw", *HOUSING_COLUMNS
    )


def _filter_train_test(df: DataFrame) -> DataFrame:
    return df.filter("channel IN ('train', 'test')").selectExpr(
        "*", "channel = 'train' AS is_train"
    )


def _read_housing_channels(spark: SparkSession, source: str) -> DataFrame:
    return _filter_train_test(
        HOUSING_BLOCKS.read(spark, source).filter(sql.is_finite(*HOUSING_COLUMNS))
    )


def _read_sample_channels(spark: SparkSession, source: str) -> DataFrame:
    return _filter_train_test(
        sequences.filter_valid_samples(SEQUENCE_SAMPLES.read(spark, source))
    )


def _next_version_folder(spark: SparkSession, model: str) -> str:
    dir_names = (
        path.partition("/")[0]
        for path in storage.glob_paths(spark, model, "*/layers.parquet")
    )
    return f"{model}/{max((int(name) for name in dir_names if name.isdecimal()), default=0) + 1}"


def _save_learning_curve(
    spark: SparkSession, schema: str, curve: list[tuple], folder: str, **sizes: int
) -> DataFrame:
    df = create_local_df(spark, schema, curve)
    df = df.selectExpr(
        "epoch",
        *(f"{size}L AS {name}" for name, size in sizes.items()),
        *df.columns[1:],
    )
    storage.write_table(df.coalesce(1), f"{folder}/curve.parquet")
    return df


def _save_housing_model(
    spark: SparkSession, network: Network, scaling: ScalingStats, folder: str
) -> Network:
    """Save the standardized network, its scaling statistics, and a serving network with the scaling folded in."""
    serving_network = scaling.in_raw_units(network)
    stats = {
        "columns": HOUSING_COLUMNS,
        "means": scaling.means.tolist(),
        "deviations": scaling.deviations.tolist(),
    }
    storage.write_json(spark, f"{folder}/scaling.json", stats)
    network_store.save_networks(
        spark,
        {network_store.HOUSING: serving_network, "housing_standardised": network},
        folder,
    )
    return serving_network
