"""Score rows with fitted models. All operators are narrow transformations (no shuffle), for batch or streaming.

The classifiers and the LSTM run as matrix products over Arrow batches, which is much faster than the
equivalent column expressions with thousands of terms. A null input produces a null result.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, get, lit, posexplode, zip_with

from nudgeworks.domain import HOUSING_FEATURES, INDICATORS, LABEL_COLUMNS
from nudgeworks.functions import codes, layers, sql
from nudgeworks.functions.arrow import (
    from_matrix,
    from_ragged,
    to_matrix,
    to_ragged,
    to_vector,
    restore_nulls,
)
from nudgeworks.models.lstm import SequenceClassifier
from nudgeworks.models.network import Network
from nudgeworks.models.pairwise import (
    PairwiseClassifier,
    ShardedClassifier,
    StoredClassifier,
    count_votes,
    most_voted_code,
)
from nudgeworks.operators.examples import FEATURES, HAS_FINITE_FEATURES
from nudgeworks.operators.sequences import has_valid_steps_sql
from nudgeworks.session import checkpoint_to_shared_dir

_COUPLING_BATCH_SIZE = 8_192


def predicted_code(
    classifier: PairwiseClassifier, features: str = "features"
) -> Column:
    """Return the class code with the most votes, aliased as ``predicted``."""
    return _apply_scoring_udf(
        "int", classifier.width, features, lambda x: pa.array(classifier.predict(x))
    ).alias("predicted")


def class_probabilities(
    classifier: PairwiseClassifier, features: str = "features"
) -> Column:
    """Return an array with one probability per class code, aliased as ``probabilities``."""
    if classifier.sigmoids is None:
        raise ValueError("The classifier was saved without probability estimates")
    probs = _apply_scoring_udf(
        "array<double>",
        classifier.width,
        features,
        lambda x: from_matrix(classifier.probabilities(x)),
    )
    return probs.alias("probabilities")


def prediction_confidences(classifier: PairwiseClassifier, feature_rows: str) -> Column:
    """Return the predicted code's probability for each row of the ``feature_rows`` array; null if uncalibrated."""

    @arrow_udf("array<double>")
    def compute_confidences(requests: pa.Array) -> pa.Array:
        x, lengths = to_ragged(requests, classifier.width)
        batches = np.array_split(x, 1 + len(x) // _COUPLING_BATCH_SIZE)
        probs = [
            classifier.probabilities(batch)[
                np.arange(len(batch)), classifier.predict(batch)
            ]
            for batch in batches
        ]
        return restore_nulls(requests, from_ragged(np.concatenate(probs), lengths))

    return (
        lit(None).cast("array<double>")
        if classifier.sigmoids is None
        else compute_confidences(feature_rows)
    )


def with_predicted_code(df: DataFrame, classifier: StoredClassifier) -> DataFrame:
    """Add the ``predicted`` code for ``features``, using a sharded or unsharded classifier."""
    if isinstance(classifier, ShardedClassifier):
        return _predict_sharded(df, classifier)
    return df.select("*", predicted_code(classifier))


def with_actual_and_predicted(
    examples: DataFrame, classifier: PairwiseClassifier, *keep_cols: str
) -> DataFrame:
    """Select ``keep_cols`` along with each example's ``actual`` and ``predicted`` codes."""
    return examples.select(
        *keep_cols, expr("code AS actual"), predicted_code(classifier)
    )


def predict_per_classifier(
    df: DataFrame,
    classifiers: Mapping[object, StoredClassifier],
    key_col: str,
    key_type: str,
) -> DataFrame:
    """Return one row per input row and classifier (named in ``key_col``), replacing ``features`` with ``predicted``.

    Unsharded classifiers share a single pass over the data. A sharded classifier takes one pass per shard.
    """
    unsharded = {
        name: model
        for name, model in classifiers.items()
        if not isinstance(model, ShardedClassifier)
    }

    def predict_all(x: np.ndarray) -> pa.Array:
        predicted = np.array(
            [classifier.predict(x) for classifier in unsharded.values()], np.int32
        )
        return from_matrix(predicted.reshape(len(unsharded), len(x)).T)

    predictions = _apply_scoring_udf(
        "array<int>", len(INDICATORS), "features", predict_all
    )
    names = lit(list(unsharded)).cast(f"array<{key_type}>")
    exploded = df.select("*", posexplode(predictions).alias("model_no", "predicted"))
    result = exploded.select(get(names, "model_no").alias(key_col), "*").drop(
        "model_no"
    )
    for name in classifiers.keys() - unsharded.keys():
        scored = _predict_sharded(df, classifiers[name]).withColumn(
            key_col, lit(name).cast(key_type)
        )
        result = result.unionByName(scored)
    return result.drop("features")


def _predict_sharded(df: DataFrame, classifier: ShardedClassifier) -> DataFrame:
    """Add ``predicted``. The accumulated margins are checkpointed, so only one shard is in memory at a time."""

    def compute_margins(shard: PairwiseClassifier) -> Column:
        return _apply_scoring_udf(
            "array<double>",
            shard.width,
            "features",
            lambda x: from_matrix(shard.margins(x)),
        )

    first_shard = classifier.load(0)
    pairs = first_shard.pairs
    margins_df = df.withColumn("margins", compute_margins(first_shard))
    for shard_index in range(1, classifier.n_slices):
        margin_sums = zip_with(
            "margins",
            compute_margins(classifier.load(shard_index)),
            lambda acc, x: acc + x,
        )
        margins_df = checkpoint_to_shared_dir(
            margins_df.withColumn("margins", margin_sums)
        )
    predicted = _apply_scoring_udf(
        "int",
        len(pairs),
        "margins",
        lambda margins: pa.array(most_voted_code(count_votes(margins, pairs))),
    )
    return margins_df.withColumn("predicted", predicted).drop("margins")


def recommend(df: DataFrame, classifier: PairwiseClassifier) -> DataFrame:
    """Return each row's predicted code, vote count and interventions; null unless all indicators are finite."""

    def predict_with_votes(x: np.ndarray) -> pa.Array:
        votes = classifier.votes(x)
        return pa.StructArray.from_arrays(
            [most_voted_code(votes), votes.max(axis=1).astype(np.int32)],
            ["predicted", "n_votes"],
        )

    features = f"IF({HAS_FINITE_FEATURES}, {FEATURES}, NULL)"
    vote = _apply_scoring_udf(
        "predicted int, n_votes int", classifier.width, features, predict_with_votes
    )
    labels = (
        f"string({codes.label_bit('vote.predicted', i)}) AS {name}"
        for i, name in enumerate(LABEL_COLUMNS)
    )
    return df.select("row_id", vote.alias("vote")).selectExpr(
        "row_id", "vote.*", *labels
    )


def predict_line_codes(
    classifiers: Mapping[int, PairwiseClassifier], version_expr: str, feature_rows: str
) -> Column:
    """Predict a code for each row of the ``feature_rows`` array, using the classifier selected by ``version_expr``."""

    @arrow_udf("array<int>")
    def predict_codes(versions: pa.Array, requests: pa.Array) -> pa.Array:
        valid_requests = requests.drop_null()
        request_versions = to_vector(versions.filter(requests.is_valid()))
        lengths = to_vector(valid_requests.value_lengths())
        predicted = np.zeros(lengths.sum(), np.int32)
        for version in np.unique(request_versions).tolist():
            x, _ = to_ragged(
                valid_requests.filter(request_versions == version),
                classifiers[version].width,
            )
            predicted[np.repeat(request_versions == version, lengths)] = classifiers[
                version
            ].predict(x)
        return restore_nulls(requests, from_ragged(predicted, lengths))

    return predict_codes(expr(version_expr), expr(feature_rows))


def with_sequence_classes(
    sequences: DataFrame, classifier: SequenceClassifier
) -> DataFrame:
    """Add the LSTM's ``logits`` and ``predicted`` class for the steps in ``x``; null if the steps are invalid."""

    @arrow_udf("array<double>")
    def compute_logits(x: pa.Array) -> pa.Array:
        return restore_nulls(
            x, from_matrix(classifier.logits(*to_ragged(x, classifier.width)))
        )

    logits = compute_logits(
        expr(f"IF({has_valid_steps_sql(classifier.width)}, x, NULL)")
    )
    predicted = (
        f"get({sql.array(map(str, classifier.classes))}, {sql.argmax('logits')})"
    )
    return sequences.withColumn("logits", logits).selectExpr(
        "*", f"{predicted} AS predicted"
    )


def with_softmax_classes(df: DataFrame, network: Network) -> DataFrame:
    """Apply a single dense layer to ``features`` and add the softmax ``probabilities`` and ``predicted`` class."""
    ((n_classes, width),), (layer,) = network.shapes.values(), network.layers()
    logits = sql.array(layers.dense(layer, [f"features[{i}]" for i in range(width)]))
    probs = sql.array(f"exp(logits[{i}] - total)" for i in range(n_classes))
    return (
        df.selectExpr("*", f"{logits} AS logits")
        .selectExpr("*", f"{layers.log_sum_exp('logits', n_classes)} AS total")
        .selectExpr(*df.columns, f"{probs} AS probabilities")
        .selectExpr("*", f"{sql.argmax('probabilities')} AS predicted")
    )


def with_house_values(blocks: DataFrame, network: Network) -> DataFrame:
    """Add the housing network's output as ``predicted``; null unless all features are finite."""
    hidden1, hidden2, output_layer = network.layers()
    # Non-nullable inputs avoid null checks, keeping the generated code small enough for the JVM to compile.
    inputs = [f"input_{i}" for i in range(len(HOUSING_FEATURES))]
    df = blocks.selectExpr(
        "*",
        *(
            f"coalesce({name}, 0D) AS {unit}"
            for name, unit in zip(HOUSING_FEATURES, inputs)
        ),
    )
    for name, layer, activation in (
        ("tanh", hidden1, "tanh({})".format),
        ("sigmoid", hidden2, layers.sigmoid),
    ):
        units = {
            f"{name}_{unit}": activation(value)
            for unit, value in enumerate(layers.dense(layer, inputs))
        }
        df, inputs = df.selectExpr(
            "*", *(f"{value} AS {unit}" for unit, value in units.items())
        ), list(units)
    (output,) = layers.dense(output_layer, inputs)
    return df.selectExpr(
        *blocks.columns,
        f"IF({sql.is_finite(*HOUSING_FEATURES)}, {output}, NULL) AS predicted",
    )


def _apply_scoring_udf(
    result_type: str,
    width: int,
    features: str,
    score_fn: Callable[[np.ndarray], pa.Array],
) -> Column:
    @arrow_udf(result_type)
    def classify(batch: pa.Array) -> pa.Array:
        return restore_nulls(batch, score_fn(to_matrix(batch, width)))

    return classify(expr(features))
