"""Classifier persistence: Parquet tables with one row per pair of class codes.

A linear pair has ``weights``; a kernel pair has ``kernel``, ``poly_degree``, ``gamma``, support ``vectors``
and their ``coefs``. A table may contain multiple models, identified by ``model_version`` or ``model_name``. A
model location is either such a table or a model directory that contains one as ``pairs.parquet``.
"""

import math
from collections.abc import Callable
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from nudgeworks.domain import INDICATORS, N_CODES
from nudgeworks.functions.arrow import (
    from_matrix,
    from_ragged,
    to_matrix,
    to_ragged,
    to_vector,
)
from nudgeworks.models.kernels import Kernel
from nudgeworks.models.pairwise import (
    KernelExpansion,
    PairwiseClassifier,
    ShardedClassifier,
    StoredClassifier,
    build_kernel_expansions,
)
from nudgeworks.session import checkpoint_to_shared_dir
from nudgeworks.sources import storage

# Models are shipped to every task, so their size is capped. This many values take 64 MB.
MAX_MODEL_VALUES = 8_000_000
_MAX_PAIRS = math.comb(N_CODES, 2)
_DUPLICATE_PAIR_MESSAGE = "a pair occurs twice; choose one version"
_SCHEMA = (
    "model_version bigint, model_name string, class_a int, class_b int, intercept double, weights array<double>, "
    "kernel string, poly_degree int, gamma double, vectors array<array<double>>, coefs array<double>, "
    "prob_a double, prob_b double"
)
_VALUE_COUNT_EXPR = "1L + greatest(size(weights), 0) + greatest(size(flatten(vectors)), 0) + greatest(size(coefs), 0)"


class ModelError(ValueError):
    """Raised when a stored model is missing or unusable."""


def pair_table_path(location: str) -> str:
    """Resolve a model location to the path of its Parquet table."""
    return (
        location if storage.is_parquet_path(location) else f"{location}/pairs.parquet"
    )


def read_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Read the pairs of all models at a location. Columns that do not apply to a model type are null."""
    if not storage.exists(spark, pair_table_path(location)):
        raise ModelError(f"There is no stored classifier at {location}")
    return spark.read.schema(_SCHEMA).parquet(pair_table_path(location))


def save_classifier(
    spark: SparkSession, classifier: PairwiseClassifier, location: str, version: int = 1
) -> None:
    """Save a classifier and its calibration, if any, overwriting any existing model."""
    class_a, class_b = classifier.pairs.astype(np.int32).T
    columns = {
        "model_version": [version] * len(class_a),
        "class_a": class_a,
        "class_b": class_b,
    }
    if classifier.expansions:
        kernel_table = (
            pa.concat_tables(map(_expansion_to_table, classifier.expansions))
            .sort_by("place")
            .drop_columns("place")
        )
        columns |= dict(zip(kernel_table.column_names, kernel_table.columns))
    else:
        columns["weights"] = from_matrix(classifier.weights)
    columns["intercept"] = classifier.intercepts
    if classifier.sigmoids is not None:
        columns["prob_a"], columns["prob_b"] = classifier.sigmoids.T
    storage.write_table(
        spark.createDataFrame(pa.table(columns)).coalesce(1), pair_table_path(location)
    )


def _expansion_to_table(expansion: KernelExpansion) -> pa.Table:
    n_pairs = len(expansion.places)
    kernel = expansion.kernel
    nonzero_mask = expansion.weights != 0
    return pa.table(
        {
            "place": expansion.places,
            "model_name": [kernel.name] * n_pairs,
            "kernel": [kernel.name] * n_pairs,
            "poly_degree": np.full(n_pairs, kernel.degree, np.int32),
            "gamma": np.full(n_pairs, kernel.gamma),
            "vectors": from_ragged(
                from_matrix(expansion.vectors[nonzero_mask.nonzero()[1]]),
                nonzero_mask.sum(axis=1),
            ),
            "coefs": from_ragged(
                expansion.weights[nonzero_mask], nonzero_mask.sum(axis=1)
            ),
        }
    )


def load_classifier(
    spark: SparkSession,
    location: str,
    version: int | str | None = None,
    width: int | None = len(INDICATORS),
) -> PairwiseClassifier:
    """Load and validate a classifier of at most ``MAX_MODEL_VALUES`` values, a limit all built-in trainers respect.

    ``version`` selects a model by number or name if the location contains several. The model must take ``width``
    indicators; if ``width`` is None, any consistent input width is accepted.
    """
    classifier = load_sharded_classifier(spark, location, version, width)
    if isinstance(classifier, ShardedClassifier):
        raise ModelError(
            f"The classifier at {location} is too large to send to the tasks whole"
        )
    return classifier


def load_sharded_classifier(
    spark: SparkSession,
    location: str,
    version: int | str | None = None,
    width: int | None = len(INDICATORS),
) -> StoredClassifier:
    """Like ``load_classifier``, but shard an oversized kernel classifier for batch jobs to apply shard by shard."""
    pairs_df, label = read_pairs(spark, location), f"The classifier at {location}"
    if version is not None:
        pairs_df = pairs_df.filter(
            col("model_name" if isinstance(version, str) else "model_version")
            == version
        )
        label = f"Classifier {version} at {location}"
    sizes = [
        size for (size,) in pairs_df.selectExpr(_VALUE_COUNT_EXPR).take(_MAX_PAIRS + 1)
    ]
    if len(sizes) > _MAX_PAIRS:
        raise ModelError(f"{label} cannot be loaded: {_DUPLICATE_PAIR_MESSAGE}")
    if sum(sizes) > MAX_MODEL_VALUES:
        return _build_sharded_classifier(
            pairs_df, label, math.ceil(sum(sizes) / MAX_MODEL_VALUES), width
        )
    return classifier_from_pairs(pairs_df.toArrow(), label, width)


def map_classifiers(
    pairs_df: DataFrame,
    key: str,
    apply_fn: Callable[[dict[Any, StoredClassifier], str], DataFrame],
    max_values: int = MAX_MODEL_VALUES,
    width: int | None = len(INDICATORS),
) -> DataFrame:
    """Return the union of ``apply_fn(classifiers by key, SQL predicate on the key)`` over all stored models.

    Models are loaded together if they fit in ``max_values``. Otherwise they are hashed into buckets, and each
    bucket's result is checkpointed before the next is loaded. Every key, stored or not, matches exactly one predicate.
    A model that exceeds the limit on its own is passed as a ``ShardedClassifier``.
    """
    n_buckets = math.ceil(
        (pairs_df.selectExpr(f"sum({_VALUE_COUNT_EXPR})").first()[0] or 0) / max_values
    )
    if n_buckets <= 1:
        return apply_fn(_load_classifiers(pairs_df, key, width), "true")

    sizes_df = pairs_df.groupBy(key).agg(expr(f"sum({_VALUE_COUNT_EXPR}) AS n_values"))
    results = []
    for bucket_id in range(n_buckets):
        predicate = f"pmod(xxhash64({key}), {n_buckets}) = {bucket_id}"
        oversized = dict(
            sizes_df.filter(f"{predicate} AND n_values > {max_values}").collect()
        )
        classifiers = _load_classifiers(
            pairs_df.filter(predicate).filter(~col(key).isin(list(oversized))),
            key,
            width,
        )
        for name, n_values in oversized.items():
            n_shards = math.ceil(n_values / max_values)
            classifiers[name] = _build_sharded_classifier(
                pairs_df.filter(col(key) == name), f"Classifier {name}", n_shards, width
            )
        results.append(checkpoint_to_shared_dir(apply_fn(classifiers, predicate)))
    return reduce(lambda left, right: left.union(right), results)


def _load_classifiers(
    pairs_df: DataFrame, key: str, width: int | None
) -> dict[Any, StoredClassifier]:
    table = pairs_df.toArrow()
    names = to_vector(table[key])
    return {
        name: classifier_from_pairs(
            table.filter(names == name), f"Classifier {name}", width
        )
        for name in np.unique(names).tolist()
    }


def _build_sharded_classifier(
    pairs_df: DataFrame, label: str, n_shards: int, width: int | None
) -> ShardedClassifier:
    def load_shard(shard_id: int) -> PairwiseClassifier:
        shard_filter = f"(item, place) -> place % {n_shards} = {shard_id}"
        columns = {
            column: expr(f"filter({column}, {shard_filter})")
            for column in ("vectors", "coefs")
        }
        shard_df = pairs_df.withColumns(columns).withColumn(
            "intercept", col("intercept") * int(shard_id == 0)
        )
        return classifier_from_pairs(shard_df.toArrow(), label, width)

    max_width = pairs_df.selectExpr("max(array_size(get(vectors, 0)))").first()[0]
    if max_width is None or not pairs_df.filter("weights IS NOT NULL").isEmpty():
        raise ModelError(
            f"{label} is too large to send to the tasks, and only support vectors can be sliced"
        )
    width = width or max_width
    return ShardedClassifier(n_shards, width, load_shard)


def filter_versions_by_width(
    pairs_df: DataFrame, width: int = len(INDICATORS)
) -> DataFrame:
    """Keep only the linear model versions in which every pair has ``width`` weights."""
    mismatched_df = pairs_df.filter(f"NOT size(weights) <=> {width}").select(
        "model_version"
    )
    return pairs_df.join(mismatched_df, "model_version", "left_anti")


def filter_uniform_width_versions(pairs_df: DataFrame) -> DataFrame:
    """Keep only the linear model versions in which every pair has the same number of weights."""
    widths_df = pairs_df.groupBy("model_version").agg(
        expr("min(size(weights)) = max(size(weights)) AS is_even")
    )
    return pairs_df.join(widths_df.filter("is_even"), "model_version", "left_semi")


def classifier_from_pairs(
    table: pa.Table, label: str, width: int | None = len(INDICATORS)
) -> PairwiseClassifier:
    """Validate one model's pairs and build the classifier. Error messages are prefixed with ``label``."""
    try:
        return _build_classifier(
            table.sort_by([("class_a", "ascending"), ("class_b", "ascending")]), width
        )
    except ValueError as error:
        raise ModelError(f"{label} cannot be loaded: {error}") from error


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


def _has_non_null_values(table: pa.Table, column: str) -> bool:
    return column in table.column_names and table[column].null_count < table.num_rows


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return to_vector(lists.value_lengths())


def _build_classifier(table: pa.Table, width: int | None) -> PairwiseClassifier:
    _require(table.num_rows > 0, "it is missing")
    pairs = np.column_stack([to_vector(table["class_a"]), to_vector(table["class_b"])])
    is_valid_pair = (
        (0 <= pairs[:, 0]) & (pairs[:, 0] < pairs[:, 1]) & (pairs[:, 1] < N_CODES)
    )
    _require(
        is_valid_pair.all(),
        f"its pairs must be ascending codes from 0 to {N_CODES - 1}",
    )
    _require(len(np.unique(pairs, axis=0)) == len(pairs), _DUPLICATE_PAIR_MESSAGE)

    weights, expansions = None, ()
    if _has_non_null_values(table, "kernel"):
        expansions = _build_expansions(table, width)
    else:
        lengths = _list_lengths(table["weights"].combine_chunks())
        width = _resolve_width(lengths, width)
        _require((lengths == width).all(), f"every pair must have {width} weights")
        weights = to_matrix(table["weights"], width)
    intercepts = to_vector(table["intercept"])
    sigmoids = None
    if _has_non_null_values(table, "prob_a"):
        sigmoids = np.column_stack(
            [to_vector(table["prob_a"]), to_vector(table["prob_b"])]
        )
    _require_finite(weights, intercepts, sigmoids)
    return PairwiseClassifier(
        pairs.astype(np.int64), weights, intercepts, expansions, sigmoids
    )


def _resolve_width(lengths: np.ndarray, expected_width: int | None) -> int:
    return expected_width or int(np.nanmax(lengths, initial=1))


def _require_finite(*arrays: np.ndarray | None) -> None:
    _require(
        all(array is None or np.isfinite(array).all() for array in arrays),
        "it has a value that is not finite",
    )


def _build_expansions(
    table: pa.Table, width: int | None
) -> tuple[KernelExpansion, ...]:
    """Build expansions from the pairs' kernels, support vectors and coefficients. Kernels may differ between pairs."""
    kernel_params = zip(
        *(table[name].to_pylist() for name in ("kernel", "gamma", "poly_degree"))
    )
    kernels = [
        Kernel(name, gamma, degree if name == "poly" else 1)
        for name, gamma, degree in kernel_params
    ]
    kernels_valid = all(
        None not in (kernel.gamma, kernel.degree) and kernel.degree >= 0
        for kernel in kernels
    )
    _require(kernels_valid, "its gamma or degree is invalid")

    vector_lists = table["vectors"].combine_chunks()
    coef_lists = table["coefs"].combine_chunks()
    _require(
        (_list_lengths(vector_lists) == _list_lengths(coef_lists)).all(),
        "every support vector must have one coefficient",
    )
    lengths = _list_lengths(vector_lists.flatten())
    width = _resolve_width(lengths, width)
    _require((lengths == width).all(), f"every support vector must have {width} values")
    (support_vectors, counts_per_pair), coefs = to_ragged(
        vector_lists, width
    ), to_vector(coef_lists.flatten())
    _require_finite(support_vectors, coefs, to_vector(table["gamma"]))
    return build_kernel_expansions(kernels, support_vectors, coefs, counts_per_pair)
